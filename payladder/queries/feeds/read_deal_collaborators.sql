SELECT deal_id, owner_id, coalesce(consultant_id, 'UNKNOWN') AS consultant_id
FROM (
    SELECT deal_id, unnest(owner_ids) AS owner_id FROM {{ detail_records }}
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY fetched_at DESC, request_id DESC) = 1
) LEFT JOIN identity_map ON owner_id = source_key
