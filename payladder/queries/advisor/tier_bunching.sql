SELECT year, quarter, plan_type, threshold::DOUBLE AS threshold,
       count(*) FILTER (measure > threshold OR measure = threshold AND NOT must_exceed) AS just_reached,
       count(*) - just_reached AS just_missed
FROM (
    SELECT DISTINCT year, quarter, plan_type, consultant_id,
           if(plan_type = 'Sales', individual_tcv, project_hours) AS measure
    FROM {{ quarterly_bonuses }}
    WHERE consultant_id IS NOT NULL
) JOIN {{ main_tiers }} USING (plan_type)
WHERE measure BETWEEN threshold * 0.95 AND threshold * 1.05
GROUP BY year, quarter, plan_type, threshold
