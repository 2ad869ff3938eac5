SELECT CASE grouping(year, quarter, plan_type) WHEN 0 THEN 'plan' WHEN 1 THEN 'quarter'
       WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, quarter, plan_type, count(*) AS result_rows, count(*) - count(total_bonus) AS unpayable_rows,
       coalesce(sum(company_booking_bonus + recurring_business_bonus) FILTER (payable), 0) AS company_amount,
       coalesce(sum((individual_commission + utilization_bonus + efficiency_bonus + timeline_bonus)::DECIMAL(18, 5))
                FILTER (payable), 0)::DOUBLE AS individual_amount,
       coalesce(sum(customer_satisfaction_bonus + mbo_bonus), 0) AS global_amount,
       coalesce(sum(total_bonus::DECIMAL(18, 5)), 0)::DOUBLE AS total_amount
FROM (SELECT *, total_bonus IS NOT NULL AS payable FROM {{ quarterly_bonuses }})
GROUP BY ROLLUP (year, quarter, plan_type)
