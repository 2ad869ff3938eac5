SELECT consultant_id, consultant_name, plan_type FROM consultant_master WHERE eligible_for_comp AND active
