SELECT year, quarter, plan_type,
       row_number() OVER (PARTITION BY year, quarter, plan_type ORDER BY total_bonus DESC, main_measure DESC,
           consultant_id) AS place,
       consultant_id, total_bonus, main_measure
FROM (
    SELECT DISTINCT year, quarter, plan_type, consultant_id, total_bonus,
           if(plan_type = 'Sales', individual_tcv, project_hours) AS main_measure
    FROM {{ quarterly_bonuses }}
    WHERE consultant_id IS NOT NULL AND plan_type IN ('Sales', 'Hybrid', 'Delivery')
)
QUALIFY place <= 10
