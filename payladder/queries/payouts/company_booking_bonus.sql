-- The quarterly target is 600000.
SELECT year, quarter, deals AS unique_deals, booked / 100 AS company_booking_total,
       round(100 * booked / 600000) / 100 AS company_target_achievement_pct,
       coalesce((SELECT max(pay) FROM {{ booking_tiers }} WHERE booked >= percent_from * 600000), 0)
           AS company_booking_bonus
FROM {{ period_bookings }}
