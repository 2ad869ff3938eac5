-- Records whose lower-cased task name contains no keyword of a time rule.
SELECT lower(task_name) AS task_name, latest
FROM {{ entry_records }} AS e
WHERE e.task_name IS NOT NULL
  AND NOT EXISTS (FROM project_rules WHERE feed = 'time' AND contains(lower(e.task_name), lower(keyword)))
