WITH reported AS (
    SELECT DISTINCT consultant_id, date_trunc('week', week_start_date)::DATE AS monday
    FROM consultant_report
    WHERE consultant_id
        IN (SELECT consultant_id FROM {{ eligible_consultants }} WHERE plan_type IN ('Hybrid', 'Delivery'))
)
SELECT a.consultant_id, a.monday + 7 AS first_missing_week, min(b.monday) - 7 AS last_missing_week,
       (min(b.monday) - a.monday) // 7 - 1 AS missing_weeks
FROM reported AS a JOIN reported AS b ON a.consultant_id = b.consultant_id AND a.monday < b.monday
GROUP BY a.consultant_id, a.monday
HAVING missing_weeks > 0
