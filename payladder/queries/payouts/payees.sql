-- Every eligible roster row in every calendar period.
SELECT consultant_id, consultant_name, plan_type, year, quarter, plan_type IN ('Hybrid', 'Delivery') AS delivers
FROM consultant_master, {{ calendar_periods }}
WHERE eligible_for_comp AND active
