WITH totals AS (
    SELECT year, quarter, count(listed) AS deals, sum(cents) AS booked, sum(recurring_cents) AS recurring,
           600000 AS goal
    FROM {{ calendar_periods }}
    LEFT JOIN (
        SELECT DISTINCT year, quarter, deal_id, deal_name, cents, is_recurring_business, close_date, true AS listed,
               if(is_recurring_business, cents, 0) AS recurring_cents
        FROM {{ deals_in_cents }}
    ) USING (year, quarter)
    GROUP BY ALL
)
SELECT year, quarter, deals AS total_unique_deals, booked / 100 AS company_booking_total,
       recurring / 100 AS recurring_booking, round(10000 * recurring / nullif(booked, 0)) / 100 AS recurring_percentage,
       goal::DOUBLE AS company_target, round(100 * booked / goal) / 100 AS target_achievement_pct,
       coalesce((SELECT arg_max(wording, pay) FROM {{ booking_tiers }} WHERE booked >= percent_from * goal),
                'Level 0: $0 (Under 50%)') AS company_bonus_tier,
       if(booked <> 0 AND recurring * sign(booked) >= 0.20 * abs(booked),
          'Recurring Bonus: $250 (20%+ recurring)', 'No Recurring Bonus (Under 20% recurring)')
              AS recurring_bonus_status
FROM totals
