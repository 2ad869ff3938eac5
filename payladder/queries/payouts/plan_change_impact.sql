-- The proposed plan raises the booking target and the contract-value and hour thresholds by a tenth.
WITH changes AS (
    SELECT year, quarter, plan_type, total_bonus::DECIMAL(18, 5) AS paid, (
        coalesce((SELECT max(pay) FROM {{ booking_tiers }}
                  WHERE company_booking_total >= 0.01 * percent_from * 600000 * 1.1), 0)
        + coalesce((SELECT max(rate) FROM {{ commission_tiers }}
                    WHERE plan = plan_type AND individual_tcv >= tcv_from * 1.1), 0) * individual_tcv
        + coalesce((SELECT max(pay) FROM {{ hour_tiers }}
                    WHERE plan = plan_type AND round(project_hours * 3600000) >= floor(ms_from * 1.1)), 0)
        - company_booking_bonus - individual_commission - utilization_bonus
    )::DECIMAL(18, 5) AS change
    FROM {{ quarterly_bonuses }}
    WHERE total_bonus IS NOT NULL
)
SELECT year, quarter, plan_type, count(*) AS payees,
       count(*) FILTER (change > 0) AS better_off, count(*) FILTER (change < 0) AS worse_off,
       sum(paid)::DOUBLE AS current_cost, sum(paid + change)::DOUBLE AS proposed_cost,
       sum(change)::DOUBLE AS cost_change, greatest(-min(change), 0)::DOUBLE AS largest_cut
FROM changes
GROUP BY ALL
