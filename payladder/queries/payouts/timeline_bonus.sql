SELECT consultant_id, plan_type, year, quarter,
       coalesce(t.finished_projects, 0) AS finished_projects, coalesce(t.on_time_projects, 0) AS on_time_projects,
       if(delivers, coalesce(t.timeline_adherence_percentage, 0), NULL) AS timeline_adherence_percentage,
       if(100 * t.on_time_projects >= needed * t.finished_projects, pay, 0)::DOUBLE AS timeline_bonus
FROM {{ payees }}
LEFT JOIN {{ timeline_adherence }} AS t USING (consultant_id, year, quarter)
-- The percentage that each role needs on time, and its bonus.
LEFT JOIN (VALUES ('Hybrid', 40, 150), ('Delivery', 50, 250)) AS terms(plan_type, needed, pay) USING (plan_type)
