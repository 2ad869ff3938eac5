SELECT year, quarter, consultant_id, count(DISTINCT deal_id) AS deals_participated, sum(cents) / 100 AS tcv_total
FROM {{ deals_in_cents }}
GROUP BY ALL
