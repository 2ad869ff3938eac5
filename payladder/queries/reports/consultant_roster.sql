FROM consultant_master ORDER BY plan_type NULLS FIRST, consultant_name NULLS FIRST
