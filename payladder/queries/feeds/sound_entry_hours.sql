-- Every sound record of a time entry as an hours row, marked if it is its id's latest record,
-- its first sound one or its last sound one.
SELECT 'CLK_' || entry_id AS report_id, coalesce(i.consultant_id, 'UNKNOWN') AS consultant_id,
       coalesce((SELECT arg_min(r.project_id, priority) FROM project_rules AS r
                 WHERE feed = 'time' AND contains(lower(task_name), lower(keyword))), 'PROJ_UNKNOWN') AS project_id,
       date_trunc('week', epoch_ms(start_ms))::DATE AS week_start_date, week_start_date + 4 AS week_end_date,
       duration_ms / 3600000 AS logged_hours, quarter(epoch_ms(start_ms)) AS quarter, year(epoch_ms(start_ms)) AS year,
       week(epoch_ms(start_ms)) AS week_number, description, latest,
       row_number() OVER (PARTITION BY entry_id ORDER BY fetched_at, page_id, position) = 1 AS earliest,
       row_number() OVER (PARTITION BY entry_id ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1 AS last_sound
FROM {{ entry_records }} LEFT JOIN identity_map AS i ON email = source_key
WHERE fault IS NULL
