WITH openings AS (
    FROM {{ deal_records }}
    WHERE deal_id IS NOT NULL
    QUALIFY lag(json_array(dealstage, amount, owner_id))
        OVER (PARTITION BY deal_id ORDER BY fetched_at, page_id, position)
        IS DISTINCT FROM json_array(dealstage, amount, owner_id)
)
SELECT deal_id, row_number() OVER landing AS version, dealstage, amount, owner_id, fetched_at AS valid_from,
       lead(fetched_at) OVER landing AS valid_to
FROM openings
WINDOW landing AS (PARTITION BY deal_id ORDER BY fetched_at, page_id, position)
