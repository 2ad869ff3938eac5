WITH budgets AS (
    SELECT project_id, sum(allowed) AS budget
    FROM (SELECT project_id, consultant_id, max(sow_ms) AS allowed FROM {{ assignments_in_ms }} GROUP BY ALL)
    GROUP BY ALL
), running AS (
    SELECT project_id, week_start_date, budget, coalesce(sum(ms), 0) AS own,
           sum(own) OVER (PARTITION BY project_id ORDER BY week_start_date) AS spent
    FROM {{ hours_in_ms }} JOIN budgets USING (project_id)
    WHERE week_start_date IS NOT NULL
    GROUP BY project_id, week_start_date, budget
)
SELECT project_id, week_start_date, own / 3600000 AS week_hours, spent / 3600000 AS cumulative_hours,
       budget / 3600000 AS budget_hours, (budget - spent) / 3600000 AS remaining_hours,
       week_start_date IS NOT DISTINCT FROM min(week_start_date) FILTER (spent > budget) OVER (PARTITION BY project_id)
           AS first_overrun
FROM running
