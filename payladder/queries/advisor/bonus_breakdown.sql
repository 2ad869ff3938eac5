SELECT consultant_id, consultant_name, plan_type, total_bonus, format('Q{} {}', quarter, year) AS period, parts.*
FROM {{ consultant_bonus }}, LATERAL (VALUES
    ('Company Performance', 'Company Booking Bonus', company_booking_bonus),
    ('Company Performance', 'Recurring Business Bonus', recurring_business_bonus),
    ('Individual Performance', 'Individual Commission', individual_commission),
    ('Individual Performance', 'Utilization Bonus', utilization_bonus),
    ('Individual Performance', 'Efficiency Bonus', efficiency_bonus),
    ('Individual Performance', 'Timeline Bonus', timeline_bonus),
    ('Global Performance', 'Customer Satisfaction Bonus', customer_satisfaction_bonus),
    ('Global Performance', 'MBO Bonus', mbo_bonus)
) AS parts(category, component, amount)
