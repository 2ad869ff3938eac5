SELECT deal_id, coalesce(consultant_id, 'UNKNOWN') AS consultant_id, dealname AS deal_name, deal_amount,
       deal_currency_code AS currency_code, closed_at, close_date, year(close_date) AS year,
       quarter(close_date) AS quarter,
       is_recurring_business
FROM {{ deal_records }} LEFT JOIN identity_map ON owner_id = source_key
WHERE latest AND dealstage = 'closedwon' AND fault IS NULL
  AND closed_at BETWEEN TIMESTAMPTZ '2024-10-01 00:00:00+00' AND TIMESTAMPTZ '2025-04-01 00:00:00+00'
