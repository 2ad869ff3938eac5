SELECT * EXCLUDE (sow_ms, spent), spent / 3600000 AS hours_logged,
       if(sow_ms IS NULL, NULL, least(spent, sow_ms)) / 3600000 AS effective_hours,
       if(spent > sow_ms,
          'OVER SOW by ' || regexp_replace((round(1000000 * (spent - sow_ms) / 3600000)::BIGINT * 0.000001)::VARCHAR,
                                           '\.?0+$', '') || ' hours',
          'Within SOW limits') AS sow_status
FROM (
    SELECT a.year, a.quarter, project_id, consultant_id, consultant_name, project_name, assigned_sow_hours, sow_ms,
           coalesce(sum(ms), 0) AS spent
    FROM {{ assignments_in_ms }} AS a
    JOIN consultant_master USING (consultant_id)
    LEFT JOIN {{ hours_in_ms }} USING (project_id, consultant_id)
    GROUP BY ALL
)
