-- Every record of a time entry with its typed values, its fault, and whether it is its id's latest.
WITH listed AS (
    SELECT page_id, fetched_at, unnest(doc -> '$.data[*]') AS record,
           generate_subscripts(doc -> '$.data[*]', 1) - 1 AS position
    FROM {{ parsed_time_pages }}
)
SELECT page_id, position, fetched_at, record ->> 'id' AS entry_id,
       try_cast(regexp_extract(record ->> 'start', '^ *([+-]?\d{1,13}) *$', 1) AS BIGINT) AS start_ms,
       try_cast(regexp_extract(record ->> 'time', '^ *([+-]?\d{1,13}) *$', 1) AS BIGINT) AS duration_ms,
       record ->> '$.user.email' AS email, record ->> '$.task.name' AS task_name,
       record ->> 'description' AS description,
       CASE WHEN entry_id IS NULL THEN 'missing_id' WHEN duration_ms IS NULL THEN 'bad_time'
            WHEN start_ms IS NULL THEN 'bad_start' WHEN (record ->> 'user') IS NULL THEN 'missing_user'
            WHEN (record ->> 'task') IS NULL THEN 'missing_task' END AS fault,
       entry_id IS NOT NULL
           AND row_number()
               OVER (PARTITION BY entry_id ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1 AS latest
FROM listed
