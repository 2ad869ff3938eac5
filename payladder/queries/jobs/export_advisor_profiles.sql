SELECT consultant_id, consultant_name, plan_type, format('Q{} {}', quarter, year) AS period, total_bonus,
       company_booking_bonus + recurring_business_bonus AS company_amount,
       round(individual_commission + utilization_bonus + efficiency_bonus + timeline_bonus, 5) AS individual_amount,
       customer_satisfaction_bonus + mbo_bonus AS global_amount,
       (consultant_id IN (SELECT consultant_id FROM {{ improvement_recommendations }}))::BIGINT AS recommendation_count
FROM {{ consultant_bonus }}
