WITH pending AS (
    SELECT consultant_id, year(close_date) AS year, quarter(close_date) AS quarter,
           round(deal_amount * 100)::BIGINT AS cents,
           CASE WHEN regexp_full_match(hs_deal_stage_probability, ' *[+-]?\d{1,13}(\.\d+)? *')
                THEN try_cast(hs_deal_stage_probability AS DECIMAL(13, 12)) END AS chance
    FROM {{ deal_records }} JOIN identity_map ON owner_id = source_key
    WHERE latest AND lower(trim(dealstage, ' ')) NOT IN ('closedwon', 'closedlost') AND deal_amount > 0
      AND closed_at IS NOT NULL AND close_date >= DATE '2025-04-01'
      AND consultant_id IN (SELECT consultant_id FROM {{ eligible_consultants }} WHERE plan_type = 'Sales')
), won AS (
    SELECT consultant_id, year, quarter, sum(round(deal_amount * 100))::BIGINT AS won FROM {{ sync_deals }} GROUP BY ALL
), climbed AS (
    SELECT * EXCLUDE (won), coalesce(won, 0) AS base, row_number() OVER largest_first AS taken,
           base + sum(cents) OVER largest_first AS reached,
           (SELECT min(100 * tcv_from) FROM {{ commission_tiers }} WHERE 100 * tcv_from > coalesce(won, 0)) AS goal
    FROM pending LEFT JOIN won USING (consultant_id, year, quarter)
    WINDOW largest_first AS (PARTITION BY consultant_id, year, quarter ORDER BY cents DESC ROWS UNBOUNDED PRECEDING)
), totals AS (
    SELECT consultant_id, year, quarter, base, count(*) AS open_deals, sum(cents) AS open_cents,
           base + sum(IF(chance BETWEEN 0 AND 1, cents * chance, 0)) AS projected,
           min(taken) FILTER (reached >= goal) AS deals_to_next_tier
    FROM climbed GROUP BY consultant_id, year, quarter, base
)
SELECT consultant_id, year, quarter, open_deals, open_cents / 100 AS open_tcv, base / 100 AS won_tcv,
       projected::DOUBLE / 100 AS projected_tcv,
       projected_tcv * coalesce((SELECT max(rate) FROM {{ commission_tiers }} WHERE projected >= 100 * tcv_from), 0) + 0
           AS projected_commission,
       deals_to_next_tier
FROM totals
