-- DuckDB counts edits in bytes, so a pair's non-ASCII characters are first swapped for control characters.
WITH pairs AS (
    SELECT *, array_to_string(list_distinct(regexp_extract_all(word || lower(keyword), '[^\x00-\x7f]')), '') AS wide,
           array_to_string([chr(code::INT) FOR code IN range(14, 32)], '') AS narrow
    FROM (
        SELECT task_name, count(*) AS entry_count, unnest(string_split(task_name, ' ')) AS word
        FROM {{ unmatched_entries }} WHERE latest GROUP BY task_name
    ) JOIN project_rules ON feed = 'time' AND word <> ''
)
SELECT task_name, entry_count, keyword, project_id,
       levenshtein(translate(word, coalesce(wide, ''), narrow), translate(lower(keyword), coalesce(wide, ''), narrow))
           AS distance
FROM pairs
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY task_name ORDER BY distance, priority) = 1
