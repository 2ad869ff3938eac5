SELECT year, quarter, consultant_id, count(*) AS finished_projects,
       count(*) FILTER (actual_end_date <= planned_end_date) AS on_time_projects,
       100 * on_time_projects / finished_projects AS timeline_adherence_percentage
FROM consultant_projects_master
WHERE actual_end_date IS NOT NULL
GROUP BY year, quarter, consultant_id
