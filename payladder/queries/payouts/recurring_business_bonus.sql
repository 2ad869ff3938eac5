-- A recurring share of 20% pays 250.
SELECT year, quarter, booked / 100 AS company_booking_total, recurring / 100 AS recurring_booking,
       round(10000 * recurring / nullif(booked, 0)) / 100 AS recurring_business_pct,
       if(booked <> 0 AND recurring * sign(booked) >= 0.20 * abs(booked), 250, 0)::DOUBLE AS recurring_business_bonus
FROM {{ period_bookings }}
