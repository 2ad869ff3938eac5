SELECT year, quarter, consultant_name, plan_type, company_booking_bonus AS company_bonus,
       recurring_business_bonus AS recurring_bonus, round(individual_commission) AS tcv_commission,
       round(project_hours) + 0 AS project_hrs,
       round(project_hours_percentage::DECIMAL(18, 2), 1)::DOUBLE AS efficiency_pct,
       utilization_bonus, efficiency_bonus, timeline_bonus, customer_satisfaction_bonus AS satisfaction_bonus,
       mbo_bonus,
       round(total_bonus) AS total_bonus
FROM {{ quarterly_bonuses }}
