WITH steps AS (
    SELECT *, if(plan_type = 'Sales', individual_tcv, project_hours) AS measure,
           measure < threshold OR measure = threshold AND must_exceed AS ahead,
           round((threshold - measure) * units) / units AS gap
    FROM {{ consultant_bonus }} JOIN {{ main_tiers }} USING (plan_type)
)
SELECT consultant_id, plan_type, year, quarter, measure AS current_value, count(*) FILTER (NOT ahead) AS tier,
       (min(threshold) FILTER (ahead))::DOUBLE AS next_threshold, min(gap) FILTER (ahead) AS gap_to_next,
       arg_min(must_exceed, threshold) FILTER (ahead) AS must_exceed, greatest(max(gap), 0) AS gap_to_top
FROM steps
GROUP BY ALL
