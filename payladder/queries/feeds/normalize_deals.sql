WITH won AS (FROM {{ deal_records }} WHERE latest AND dealstage = 'closedwon' AND fault IS NULL),
participants AS (
    SELECT deal_id, coalesce(consultant_id, 'UNKNOWN') AS consultant_id, 'Owner' AS participation_type
    FROM won LEFT JOIN identity_map ON owner_id = source_key
    UNION ALL
    SELECT deal_id, consultant_id, 'Collaborator' FROM {{ read_deal_collaborators }}
)
SELECT deal_id, consultant_id, quarter(close_date) AS quarter, year(close_date) AS year, dealname AS deal_name,
       deal_amount,
       close_date, participation_type, is_recurring_business, NULL::VARCHAR AS client_name,
       hs_analytics_source AS channel,
       'PS' AS deal_type
FROM won JOIN participants USING (deal_id)
