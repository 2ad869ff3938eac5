-- Every row of every table, with a flag for each check that applies to it.
WITH keyed AS (
    SELECT 'consultant_master' AS table_name, [consultant_id] AS parts FROM consultant_master
    UNION ALL BY NAME SELECT 'time_master' AS table_name, [year::VARCHAR, quarter::VARCHAR] AS parts FROM time_master
    UNION ALL BY NAME
    SELECT 'deals_report' AS table_name, [deal_id, consultant_id] AS parts, consultant_id, year, quarter
    FROM deals_report
    UNION ALL BY NAME
    SELECT 'consultant_projects_master' AS table_name, [project_id, consultant_id] AS parts, consultant_id, deal_id,
           year, quarter
    FROM consultant_projects_master
    UNION ALL BY NAME
    SELECT 'consultant_report' AS table_name, [report_id] AS parts, consultant_id, project_id, year, quarter
    FROM consultant_report
    UNION ALL BY NAME
    SELECT 'customer_satisfaction' AS table_name, [satisfaction_id] AS parts, project_id, year, quarter
    FROM customer_satisfaction
), flagged AS (
    SELECT table_name, list_count(parts) < len(parts) AS null_key,
           NOT null_key AND row_number() OVER (PARTITION BY table_name, parts) > 1 AS repeated_key,
           consultant_id IS NOT NULL
               AND NOT EXISTS (FROM consultant_master AS m WHERE m.consultant_id = k.consultant_id)
               AS unknown_consultant,
           project_id IS NOT NULL
               AND NOT EXISTS (FROM consultant_projects_master AS m WHERE m.project_id = k.project_id)
               AS unknown_project,
           deal_id IS NOT NULL AND NOT EXISTS (FROM deals_report AS m WHERE m.deal_id = k.deal_id) AS unknown_deal,
           NOT EXISTS (FROM time_master AS m WHERE m.year = k.year AND m.quarter = k.quarter) AS unknown_period
    FROM keyed AS k
), checks AS (
    SELECT table_name, unnest(['null_key', 'repeated_key'] || more) AS check_name
    FROM (VALUES
        ('deals_report', ['unknown_consultant', 'unknown_period']),
        ('consultant_projects_master', ['unknown_consultant', 'unknown_deal', 'unknown_period']),
        ('consultant_report', ['unknown_consultant', 'unknown_project', 'unknown_period']),
        ('customer_satisfaction', ['unknown_project', 'unknown_period']),
        ('consultant_master', []), ('time_master', [])
    ) AS listed(table_name, more)
)
SELECT table_name, check_name, count(failed) AS total_rows, count(*) FILTER (failed) AS failed_rows
FROM checks
LEFT JOIN (UNPIVOT flagged ON COLUMNS(* EXCLUDE table_name) INTO NAME check_name VALUE failed)
    USING (table_name, check_name)
GROUP BY ALL
