-- The commission ladder: contract value, rate on all of it, and band in reports.
SELECT 'Sales' AS plan, tcv_from, rate, band
FROM (VALUES (50000, 0.01, '50K-500K'), (500000, 0.015, '500K-1M'), (1000000, 0.02, '>=1M'))
    AS tiers(tcv_from, rate, band)
