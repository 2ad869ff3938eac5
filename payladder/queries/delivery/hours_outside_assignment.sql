SELECT year, quarter, consultant_id, status, count(*) AS row_count, coalesce(sum(ms), 0) / 3600000 AS hours
FROM (
    SELECT *, CASE
        WHEN NOT EXISTS (
            FROM consultant_projects_master AS a WHERE a.project_id = h.project_id AND a.consultant_id = h.consultant_id
        ) THEN 'unassigned'
        WHEN week_start_date IS NULL THEN 'undated'
        WHEN EXISTS (
            FROM consultant_projects_master AS a
            WHERE a.project_id = h.project_id AND a.consultant_id = h.consultant_id
              AND (week_start_date + 6 >= coalesce(actual_start_date, planned_start_date)) IS NOT FALSE
              AND (week_start_date <= actual_end_date) IS NOT FALSE
        ) THEN 'inside'
        ELSE 'outside'
    END AS status
    FROM {{ hours_in_ms }} AS h
)
GROUP BY ALL
