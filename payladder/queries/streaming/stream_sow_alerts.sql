SELECT project_id, consultant_id, allowed / 3600000 AS assigned_sow_hours, spent / 3600000 AS hours_logged,
       (spent - allowed) / 3600000 AS hours_over
FROM (SELECT project_id, consultant_id, max(sow_ms) AS allowed FROM {{ assignments_in_ms }} GROUP BY ALL)
JOIN (SELECT project_id, consultant_id, coalesce(sum(ms), 0) AS spent FROM {{ hours_in_ms }} GROUP BY ALL)
    USING (project_id, consultant_id)
WHERE spent > allowed
