WITH totals AS (
    SELECT p.*, coalesce(cents, 0)::BIGINT AS cents, coalesce(deals, 0) AS deals, coalesce(ms, 0) AS ms
    FROM {{ payees }} AS p
    LEFT JOIN (
        SELECT consultant_id, year, quarter, sum(cents) AS cents, count(DISTINCT deal_id) AS deals
        FROM {{ deals_in_cents }} GROUP BY ALL
    ) USING (consultant_id, year, quarter)
    LEFT JOIN (SELECT consultant_id, year, quarter, sum(ms) AS ms FROM {{ hours_in_ms }} GROUP BY ALL)
        USING (consultant_id, year, quarter)
)
SELECT year, quarter, consultant_id, consultant_name, plan_type, cents / 100 AS tcv, deals AS deals_count,
       if(delivers, ms / 3600000, NULL) AS hours_logged,
       coalesce(
           (SELECT format('TCV {}: {} commission', arg_max(band, rate), round(max(rate) * cents * 0.01)::BIGINT)
            FROM {{ commission_tiers }} WHERE plan = plan_type AND cents >= 100 * tcv_from),
           (SELECT format('Hours {}: ${}', arg_max(band, pay), max(pay))
            FROM {{ hour_tiers }} WHERE plan = plan_type AND ms >= ms_from),
           below_all
       ) AS expected_primary_bonus
FROM totals
-- What each role is told below its first step.
LEFT JOIN (VALUES ('Sales', 'TCV < 50K: No commission'), ('Hybrid', 'Hours < 100: $0'), ('Delivery', 'Hours < 200: $0'))
    AS labels(plan_type, below_all) USING (plan_type)
