-- Without a target of its own, a period has the plan's: 600000 and 20%.
WITH targets AS (
    SELECT year, quarter,
           round(100 * coalesce(max(company_booking_target) FILTER (active), 600000))::BIGINT AS goal,
           coalesce(max(recurring_target_pct) FILTER (active), 0.20) AS share_goal
    FROM time_master
    GROUP BY ALL
)
SELECT year, quarter, goal / 100 AS booking_target, share_goal AS recurring_target,
       booked / 100 AS company_booking_total, round(10000 * booked / nullif(goal, 0)) / 100 AS achievement_pct,
       coalesce((SELECT max(pay) FROM {{ booking_tiers }} WHERE 100 * booked / nullif(goal, 0) >= percent_from), 0)
           AS company_booking_bonus,
       if(recurring / nullif(booked, 0) >= share_goal, 250, 0)::DOUBLE AS recurring_business_bonus
FROM {{ period_bookings }} JOIN targets USING (year, quarter)
