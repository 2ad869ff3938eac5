-- Every planned day is listed, and the workdays among them are counted.
WITH pairs AS (
    SELECT project_id, consultant_id, max(sow_ms) AS sow_ms, min(planned_start_date) AS first_day,
           max(planned_end_date) AS last_day
    FROM {{ assignments_in_ms }}
    WHERE project_id IS NOT NULL AND consultant_id IS NOT NULL
    GROUP BY ALL
), workdays AS (
    SELECT project_id, consultant_id, sow_ms, date_trunc('week', day)::DATE AS monday, count(*) AS days,
           sum(count(*)) OVER (PARTITION BY project_id, consultant_id) AS all_days
    FROM (SELECT *, first_day + unnest(range(last_day - first_day + 1))::INT AS day FROM pairs)
    WHERE sow_ms > 0 AND isodow(day) <= 5
    GROUP BY project_id, consultant_id, sow_ms, monday
), planned AS (
    SELECT consultant_id, monday, count(*) AS projects, sum((2 * sow_ms * days + all_days) // (2 * all_days)) AS shares
    FROM workdays
    GROUP BY ALL
), weeks AS (
    SELECT consultant_id, min(monday) + unnest(range(0, max(monday) - min(monday) + 1, 7))::INT AS monday
    FROM planned
    GROUP BY consultant_id
), logged AS (
    SELECT consultant_id, date_trunc('week', week_start_date)::DATE AS monday, sum(ms) AS logged_ms
    FROM {{ hours_in_ms }}
    GROUP BY ALL
)
SELECT consultant_id, monday AS week_start_date, coalesce(projects, 0) AS project_count,
       coalesce(shares, 0) / 3600000 AS planned_hours, coalesce(logged_ms, 0) / 3600000 AS logged_hours,
       CASE WHEN projects IS NULL THEN 'bench' WHEN shares > 40 * 3600000 THEN 'overbooked' ELSE 'booked' END AS status
FROM weeks LEFT JOIN planned USING (consultant_id, monday) LEFT JOIN logged USING (consultant_id, monday)
