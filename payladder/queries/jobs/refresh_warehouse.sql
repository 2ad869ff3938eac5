WITH run_time AS (SELECT TIMESTAMPTZ '2025-06-30 18:00:00Z')
SELECT consultant_id, plan_type, year, quarter, company_booking_total, recurring_business_pct, individual_tcv,
       project_hours, total_quarter_hours, customer_satisfaction_score, total_bonus
FROM {{ refreshed_results }}
