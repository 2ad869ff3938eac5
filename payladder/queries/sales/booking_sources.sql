WITH deals AS (
    SELECT year, quarter, cents, min(client_name) AS client, min(channel) AS channel, min(deal_type) AS deal_type
    FROM {{ deals_in_cents }} JOIN {{ calendar_periods }} USING (year, quarter)
    GROUP BY year, quarter, deal_id, cents, is_recurring_business
), marked AS (
    SELECT year, quarter, cents, sum(cents) OVER (PARTITION BY year, quarter) AS total,
           client <> '' AND EXISTS (FROM deals AS earlier WHERE earlier.client = deal.client
                                    AND (earlier.year, earlier.quarter) < (deal.year, deal.quarter)) AS came_back,
           unnest(['client_name', 'channel', 'deal_type']) AS dimension,
           unnest([client, channel, deal_type]) AS dimension_value
    FROM deals AS deal
)
SELECT year, quarter, dimension, dimension_value, count(*) AS deal_count, coalesce(sum(cents), 0) / 100 AS booking,
       coalesce(sum(cents) FILTER (came_back), 0) / 100 AS returning_booking,
       100 * coalesce(sum(cents), 0) / nullif(any_value(total), 0) AS share_pct
FROM marked
GROUP BY year, quarter, dimension, dimension_value
