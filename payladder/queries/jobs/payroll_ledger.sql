-- Everything is calculated afresh for every run, and the runs are then compared.
WITH results AS MATERIALIZED (
    SELECT 0 AS run_number, * FROM {{ quarterly_bonuses }}
    UNION ALL BY NAME
    (WITH run_time AS (SELECT TIMESTAMPTZ '2025-04-30 18:00:00Z')
     SELECT 1 AS run_number, * FROM {{ refreshed_results }})
    UNION ALL BY NAME
    (WITH run_time AS (SELECT TIMESTAMPTZ '2025-05-31 18:00:00Z')
     SELECT 2 AS run_number, * FROM {{ refreshed_results }})
    UNION ALL BY NAME
    SELECT 3 AS run_number, * FROM {{ refresh_warehouse }}
), dues AS (
    SELECT run_number, consultant_id, year, quarter, coalesce(round(sum(total_bonus::DECIMAL(24, 6)), 2), 0) AS due
    FROM (SELECT DISTINCT unnest(range(4)) AS run_number, consultant_id, year, quarter FROM results)
    LEFT JOIN results USING (run_number, consultant_id, year, quarter)
    WHERE consultant_id IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT *, due - lag(due, 1, 0) OVER (PARTITION BY consultant_id, year, quarter ORDER BY run_number) AS posted,
           sum(due) OVER (PARTITION BY consultant_id, run_number) AS total_due
    FROM dues
)
SELECT run_number, consultant_id, year, quarter, due::DOUBLE AS due_amount, posted::DOUBLE AS posted_amount,
       total_due::DOUBLE AS balance
FROM changes
WHERE posted <> 0
