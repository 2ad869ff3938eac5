WITH texts AS (
    SELECT 'time' AS feed, task_name AS source_text, count(*) AS occurrences FROM {{ entry_records }} GROUP BY ALL
    UNION ALL
    SELECT 'survey', project_name, count(*) FROM customer_satisfaction GROUP BY ALL
)
SELECT t.feed, source_text, occurrences, count(r.priority) AS matching_rules, min(r.priority) AS priority,
       coalesce(arg_min(r.project_id, r.priority), 'PROJ_UNKNOWN') AS project_id
FROM texts AS t LEFT JOIN project_rules AS r ON t.feed = r.feed AND contains(lower(source_text), lower(keyword))
GROUP BY ALL
