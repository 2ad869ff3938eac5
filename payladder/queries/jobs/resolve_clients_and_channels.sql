WITH won AS (FROM {{ deal_records }} WHERE latest AND dealstage = 'closedwon' AND fault IS NULL),
known AS (
    SELECT DISTINCT deal_id AS known_id, client_name, nullif(lower(split_part(deal_name, ' ', 1)), '') AS lead_word
    FROM deals_report WHERE deal_id IS NOT NULL AND client_name <> ''
), votes AS (
    SELECT DISTINCT deal_id, 'deal_id' AS how, client_name, 1 AS deals FROM won JOIN known ON deal_id = known_id
    UNION ALL
    SELECT deal_id, 'name', client_name, count(DISTINCT known_id)
    FROM won JOIN known ON lead_word = lower(split_part(dealname, ' ', 1))
    WHERE deal_id NOT IN (SELECT known_id FROM known)
    GROUP BY deal_id, client_name
)
SELECT deal_id, first(client_name ORDER BY deals DESC, client_name) AS client_name,
       coalesce(any_value(how), 'none') AS matched_by, count(votes.client_name) AS candidate_count,
       CASE hs_analytics_source WHEN 'REFERRAL' THEN 'Referral' WHEN 'PARTNER_LEAD' THEN 'Partner'
            WHEN 'TRADE_FAIR' THEN 'Event' WHEN 'COLD_CALL' THEN 'Outbound'
            ELSE coalesce(hs_analytics_source, '') END AS channel
FROM won LEFT JOIN votes USING (deal_id)
GROUP BY deal_id, hs_analytics_source
