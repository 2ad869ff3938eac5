SELECT consultant_id, week_start_date, count(*) AS entry_count,
       sum(round(logged_hours * 3600000)::BIGINT) / 3600000 AS logged_hours
FROM {{ normalize_time_entries }}
GROUP BY ALL
