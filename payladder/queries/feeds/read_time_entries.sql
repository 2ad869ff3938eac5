SELECT page_id, position, entry_id, epoch_ms(start_ms) AT TIME ZONE 'UTC' AS started_at, duration_ms, email, task_name,
       description
FROM {{ entry_records }}
WHERE epoch_ms(start_ms) BETWEEN TIMESTAMP '2025-04-01' AND TIMESTAMP '2025-06-30 18:00:00'
