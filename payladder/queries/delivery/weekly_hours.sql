SELECT consultant_id, project_id, week_start_date, year, quarter, max(week_end_date) AS week_end_date,
       max(week_number) AS week_number, sum(ms) / 3600000 AS logged_hours, count(*) AS row_count
FROM {{ hours_in_ms }}
GROUP BY ALL
