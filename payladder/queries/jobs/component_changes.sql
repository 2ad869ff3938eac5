-- Compares the rows of a table "results" that are restated with those that are not.
WITH amounts AS (
    SELECT consultant_id, year, quarter, component, sum(if(restated, 0, amount)::DECIMAL(24, 6)) AS earlier,
           sum(if(restated, amount, 0)::DECIMAL(24, 6)) AS later
    FROM results UNPIVOT (amount FOR component IN (
        company_booking_bonus, recurring_business_bonus, individual_commission, utilization_bonus, efficiency_bonus,
        timeline_bonus, customer_satisfaction_bonus, mbo_bonus
    ))
    WHERE consultant_id IS NOT NULL AND total_bonus IS NOT NULL
    GROUP BY ALL
)
SELECT consultant_id, year, quarter, component, earlier::DOUBLE AS amount_before, later::DOUBLE AS amount_after,
       (later - earlier)::DOUBLE AS change
FROM amounts
WHERE earlier <> later
