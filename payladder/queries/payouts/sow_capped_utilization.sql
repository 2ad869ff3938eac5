WITH spent AS (
    SELECT project_id, consultant_id, year, quarter, cap, sum(coalesce(ms, 0)) AS own,
           sum(own) OVER (PARTITION BY project_id, consultant_id ORDER BY year, quarter) AS so_far
    FROM {{ hours_in_ms }}
    JOIN (SELECT project_id, consultant_id, max(sow_ms) AS cap FROM {{ assignments_in_ms }} GROUP BY ALL)
        USING (project_id, consultant_id)
    WHERE year IS NOT NULL AND quarter IS NOT NULL
    GROUP BY project_id, consultant_id, year, quarter, cap
), totals AS (
    SELECT consultant_id, plan_type, year, quarter, sum(own) AS assigned,
           sum(if(cap IS NULL, own, least(cap, so_far) - least(cap, so_far - own))) AS capped
    FROM spent
    JOIN (SELECT DISTINCT consultant_id, plan_type FROM {{ eligible_consultants }}) USING (consultant_id)
    WHERE plan_type IN ('Hybrid', 'Delivery')
    GROUP BY ALL
)
SELECT consultant_id, plan_type, year, quarter, assigned / 3600000 AS assigned_hours, capped / 3600000 AS capped_hours,
       coalesce((SELECT max(pay) FROM {{ hour_tiers }} WHERE plan = plan_type AND ms_from <= assigned), 0)::DOUBLE
           AS uncapped_bonus,
       coalesce((SELECT max(pay) FROM {{ hour_tiers }} WHERE plan = plan_type AND ms_from <= capped), 0)::DOUBLE
           AS capped_bonus
FROM totals
