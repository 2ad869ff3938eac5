SELECT a.year, a.quarter, project_id, consultant_id, project_name, assigned_sow_hours,
       sum(ms) / 3600000 AS hours_logged,
       if(hours_logged + assigned_sow_hours IS NULL, NULL, least(hours_logged, assigned_sow_hours)) AS effective_hours
FROM consultant_projects_master AS a LEFT JOIN {{ hours_in_ms }} USING (project_id, consultant_id)
GROUP BY a.year, a.quarter, project_id, consultant_id, project_name, assigned_sow_hours
