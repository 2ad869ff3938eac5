-- Every deal record with its typed values, its fault if it were won, and whether it is its id's latest.
WITH listed AS (
    SELECT page_id, fetched_at, doc ->> '$.paging.next.after' AS next_cursor, unnest(doc -> '$.results[*]') AS record,
           generate_subscripts(doc -> '$.results[*]', 1) - 1 AS position
    FROM {{ parsed_deal_pages }}
), texts AS (
    SELECT page_id, position, record ->> 'id' AS deal_id,
           record ->> '$.properties.dealname' AS dealname, record ->> '$.properties.amount' AS amount,
           record ->> '$.properties.closedate' AS closedate, record ->> '$.properties.dealstage' AS dealstage,
           record ->> '$.properties.hubspot_owner_id' AS owner_id,
           record ->> '$.properties.deal_currency_code' AS deal_currency_code,
           record ->> '$.properties.createdate' AS createdate,
           record ->> '$.properties.hs_deal_stage_probability' AS hs_deal_stage_probability,
           record ->> '$.properties.hs_analytics_source' AS hs_analytics_source, next_cursor, fetched_at
    FROM listed
)
SELECT *,
       CASE WHEN regexp_full_match(closedate, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
            THEN try_cast(closedate AS TIMESTAMPTZ) END AS closed_at,
       try_cast(closedate[:10] AS DATE) AS close_date,
       CASE WHEN amount IS NULL OR amount = '' THEN 0
            WHEN regexp_full_match(trim(amount, ' '), '[+-]?\d{1,13}(\.\d+)?')
                THEN try_cast(amount AS DOUBLE) END AS deal_amount,
       regexp_matches(lower(dealname), 'renewal|subscription|recurring|maintenance') AS is_recurring_business,
       CASE WHEN deal_id IS NULL THEN 'missing_id' WHEN closed_at IS NULL THEN 'bad_close_date'
            WHEN deal_amount IS NULL THEN 'bad_amount' WHEN dealname IS NULL THEN 'missing_name' END AS fault,
       deal_id IS NOT NULL
           AND row_number()
               OVER (PARTITION BY deal_id ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1 AS latest
FROM texts
