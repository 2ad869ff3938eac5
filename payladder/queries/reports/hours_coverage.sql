SELECT year, quarter, consultant_id, consultant_name, plan_type, count(*) AS weeks_reported,
       sum(ms) / 3600000 AS total_hours,
       round(10 * sum(ms) / (3600000 * count(ms))) / 10 AS avg_hours_per_week,
       min(week_start_date) AS first_week, max(week_end_date) AS last_week
FROM {{ hours_in_ms }} JOIN consultant_master USING (consultant_id)
GROUP BY ALL
