WITH spans AS (
    SELECT consultant_id, entry_id, start_ms, start_ms + duration_ms AS end_ms
    FROM {{ entry_records }} JOIN identity_map ON email = source_key
    WHERE latest AND duration_ms > 0 AND start_ms IS NOT NULL
)
SELECT consultant_id, a.entry_id AS entry_id_a, b.entry_id AS entry_id_b,
       least(a.end_ms, b.end_ms) - greatest(a.start_ms, b.start_ms) AS overlap_ms
FROM spans AS a JOIN spans AS b USING (consultant_id)
WHERE a.entry_id < b.entry_id AND overlap_ms > 0
