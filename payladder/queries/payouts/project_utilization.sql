WITH matched AS (
    SELECT h.year, h.quarter, consultant_id, coalesce(sum(ms), 0) AS part
    FROM {{ hours_in_ms }} AS h JOIN consultant_projects_master USING (project_id, consultant_id)
    GROUP BY ALL
), everything AS (
    SELECT year, quarter, consultant_id, coalesce(sum(ms), 0) AS whole FROM {{ hours_in_ms }} GROUP BY ALL
)
SELECT m.year, m.quarter, m.consultant_id, part / 3600000 AS project_hours, whole / 3600000 AS total_quarter_hours,
       round(10000 * part / nullif(whole, 0)) / 100 AS project_hours_percentage
FROM matched AS m
JOIN everything AS e
    ON m.consultant_id = e.consultant_id AND m.year IS NOT DISTINCT FROM e.year
        AND m.quarter IS NOT DISTINCT FROM e.quarter
