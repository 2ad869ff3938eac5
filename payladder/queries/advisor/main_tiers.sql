-- The steps of each role's main ladder, and the exact units of its measure.
SELECT plan AS plan_type, tcv_from AS threshold, false AS must_exceed, 100 AS units FROM {{ commission_tiers }}
UNION ALL
SELECT plan, hours_from, must_exceed, 3600000 FROM {{ hour_tiers }}
