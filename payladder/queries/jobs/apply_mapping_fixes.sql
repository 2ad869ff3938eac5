WITH corrections AS MATERIALIZED (
    SELECT 'CLK_' || entry_id AS report_id, suggested_consultant_id AS new_consultant, task.project_id AS new_project
    FROM {{ entry_records }} AS entry
    LEFT JOIN {{ unmapped_identities }} ON feed = 'time' AND source_key = email
    LEFT JOIN {{ suggest_project_rules }} AS task ON task.task_name = lower(entry.task_name)
    WHERE latest AND fault IS NULL
), loaded AS MATERIALIZED {{ upsert_time_entries }}, repaired AS MATERIALIZED (
    SELECT * REPLACE (
        coalesce(new_consultant, consultant_id) AS consultant_id, coalesce(new_project, project_id) AS project_id
    )
    FROM loaded LEFT JOIN corrections USING (report_id)
), bonuses AS (
    SELECT consultant_id, year, quarter, sum(total_bonus) FILTER (NOT fixed) AS bonus_before,
           sum(total_bonus) FILTER (fixed) AS bonus_after
    FROM (
        (WITH consultant_report AS (FROM loaded) SELECT false AS fixed, * FROM {{ quarterly_bonuses }})
        UNION ALL
        (WITH consultant_report AS (FROM repaired) SELECT true, * FROM {{ quarterly_bonuses }})
    )
    GROUP BY ALL
), repairs AS (
    SELECT consultant_id, year, quarter, count(new_consultant) AS identity_rows, count(new_project) AS project_rows,
           sum(round(logged_hours * 3600000)::BIGINT) / 3600000 AS repaired_hours
    FROM repaired
    WHERE new_consultant IS NOT NULL OR new_project IS NOT NULL
    GROUP BY ALL
)
FROM repairs LEFT JOIN bonuses USING (consultant_id, year, quarter)
