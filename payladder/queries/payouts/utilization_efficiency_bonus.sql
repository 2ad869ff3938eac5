WITH worked AS (
    SELECT p.*, round(coalesce(u.project_hours, 0) * 3600000)::BIGINT AS part,
           round(coalesce(u.total_quarter_hours, 0) * 3600000)::BIGINT AS whole
    FROM {{ payees }} AS p LEFT JOIN {{ project_utilization }} AS u USING (consultant_id, year, quarter)
)
SELECT consultant_id, plan_type, year, quarter,
       if(delivers, part / 3600000, NULL) AS project_hours,
       if(delivers, whole / 3600000, NULL) AS total_quarter_hours,
       coalesce((SELECT max(pay) FROM {{ hour_tiers }} WHERE plan = plan_type AND ms_from <= part), 0)::DOUBLE
           AS utilization_bonus,
       if(whole <> 0 AND part * sign(whole) >= needed * abs(whole), reward, 0)::DOUBLE AS efficiency_bonus
FROM worked
-- The share of hours that each role needs on assigned projects, and its bonus.
LEFT JOIN (VALUES ('Hybrid', 0.80, 150), ('Delivery', 0.80, 250)) AS terms(plan_type, needed, reward) USING (plan_type)
