-- The utilization ladders: hours, whether they must be exceeded, bonus, and band in reports.
SELECT plan, hours_from, must_exceed, hours_from * 3600000::BIGINT + must_exceed::INT AS ms_from, pay, band
FROM (VALUES
    ('Hybrid', 100, false, 150, '100-175'),
    ('Hybrid', 175, false, 300, '175-225'),
    ('Hybrid', 225, true, 400, '> 225'),
    ('Delivery', 200, false, 250, '200-350'),
    ('Delivery', 350, false, 500, '350-450'),
    ('Delivery', 450, true, 600, '> 450')
) AS tiers(plan, hours_from, must_exceed, pay, band)
