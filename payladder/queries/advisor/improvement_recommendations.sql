SELECT consultant_id, plan_type, year, quarter, if(plan_type = 'Sales', individual_tcv, project_hours) AS current_value,
       goal::DOUBLE AS goal_value, recommendation
FROM {{ consultant_bonus }}
-- Each role's top goal and its advice.
JOIN (VALUES
    ('Sales', 1000000, 'Enfócate en cerrar deals de mayor valor para alcanzar $1M TCV.'),
    ('Hybrid', 225, 'Incrementa horas de proyecto para obtener utilization bonus.'),
    ('Delivery', 450, 'Aumenta las horas de proyecto para maximizar el bonus.')
) AS advice(plan_type, goal, recommendation) USING (plan_type)
WHERE current_value < goal
