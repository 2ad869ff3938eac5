WITH totals AS (
    SELECT year(close_date) AS year, quarter(close_date) AS quarter, count(*) AS won_deals, sum(cents) AS booked,
           coalesce(sum(cents) FILTER (is_recurring_business), 0) AS recurring
    FROM (SELECT *, round(deal_amount * 100)::BIGINT AS cents FROM {{ deal_records }})
    WHERE latest AND dealstage = 'closedwon' AND fault IS NULL
    GROUP BY ALL
)
SELECT year, quarter, won_deals, booked / 100 AS company_booking_total, recurring / 100 AS recurring_booking,
       coalesce((SELECT max(pay) FROM {{ booking_tiers }} WHERE booked >= percent_from * 600000), 0)
           AS company_booking_bonus
FROM totals
