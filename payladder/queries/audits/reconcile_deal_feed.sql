SELECT deal_id,
       CASE WHEN kept IS NULL THEN 'not_loaded' WHEN dealstage IS DISTINCT FROM 'closedwon' THEN 'no_longer_won'
            WHEN round(deal_amount * 100) = round(stored_amount * 100) THEN 'agrees'
            ELSE 'amount_differs' END AS status,
       deal_amount AS feed_amount, stored_amount, coalesce(kept, 0) AS stored_rows
FROM {{ deal_records }}
LEFT JOIN (SELECT deal_id, count(*) AS kept, max(deal_amount) AS stored_amount FROM deals_report GROUP BY ALL)
    USING (deal_id)
WHERE latest AND (dealstage = 'closedwon' OR kept IS NOT NULL)
