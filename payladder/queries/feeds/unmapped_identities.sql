WITH seen AS (
    SELECT 'deals' AS feed, owner_id AS source_key FROM {{ deal_records }} WHERE latest AND dealstage = 'closedwon'
    UNION ALL
    SELECT 'time', email FROM {{ entry_records }} WHERE latest
)
SELECT *, (SELECT min(consultant_id) FROM identity_map AS i
           WHERE lower(trim(i.source_key, ' ')) = lower(trim(u.source_key, ' '))) AS suggested_consultant_id
FROM (SELECT feed, source_key, count(*) AS record_count FROM seen ANTI JOIN identity_map
    USING (source_key) GROUP BY ALL) AS u
