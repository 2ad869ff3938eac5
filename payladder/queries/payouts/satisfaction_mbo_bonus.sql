SELECT consultant_id, plan_type, year, quarter, coalesce(avg_stars, 0) AS customer_satisfaction_score,
       if(bonus_achieved, pay, 0)::DOUBLE AS customer_satisfaction_bonus, true AS mbo_completed,
       pay::DOUBLE AS mbo_bonus
FROM {{ payees }}
LEFT JOIN {{ company_satisfaction }} USING (year, quarter)
-- What each role gets for customer satisfaction, and again for its objectives.
LEFT JOIN (VALUES ('Sales', 500), ('Hybrid', 250), ('Delivery', 250)) AS terms(plan_type, pay) USING (plan_type)
