SELECT *, round(assigned_sow_hours * 3600000)::BIGINT AS sow_ms FROM consultant_projects_master
