WITH batch AS {{ sync_deals }}
SELECT * EXCLUDE (client_name, channel)
FROM (
    FROM deals_report ANTI JOIN (SELECT year, quarter FROM batch UNION SELECT 2025, 2) USING (year, quarter)
    UNION ALL BY NAME
    FROM batch
)
