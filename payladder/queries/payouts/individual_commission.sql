WITH rated AS (
    SELECT *, coalesce(total, 0) * 0.01 AS tcv,
           coalesce((SELECT max(rate) FROM {{ commission_tiers }} WHERE plan = plan_type AND total >= 100 * tcv_from),
               0)
               AS rate
    FROM {{ payees }}
    LEFT JOIN (SELECT consultant_id, year, quarter, sum(cents)::BIGINT AS total FROM {{ deals_in_cents }} GROUP BY ALL)
        USING (consultant_id, year, quarter)
)
SELECT consultant_id, plan_type, year, quarter, tcv::DOUBLE AS individual_tcv, rate::DOUBLE AS commission_rate,
       (tcv * rate)::DOUBLE AS individual_commission
FROM rated
