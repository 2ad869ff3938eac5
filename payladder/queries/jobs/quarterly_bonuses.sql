-- Components meet on a text key, so that rows with a null id or plan find their own.
WITH people AS (
    SELECT *, json_array(consultant_id, plan_type, year, quarter) AS payee FROM {{ payees }}
), sold AS (
    SELECT DISTINCT *, json_array(consultant_id, plan_type, year, quarter) AS payee
    FROM {{ individual_commission }}
), worked AS (
    SELECT DISTINCT *, json_array(consultant_id, plan_type, year, quarter) AS payee
    FROM {{ utilization_efficiency_bonus }}
), punctual AS (
    SELECT DISTINCT *, json_array(consultant_id, plan_type, year, quarter) AS payee
    FROM {{ timeline_bonus }}
), rated AS (
    SELECT DISTINCT *, json_array(consultant_id, plan_type, year, quarter) AS payee
    FROM {{ satisfaction_mbo_bonus }}
)
SELECT p.consultant_id, p.consultant_name, p.plan_type, p.quarter, p.year,
       c.company_booking_total, company_target_achievement_pct, company_booking_bonus,
       recurring_business_pct, recurring_business_bonus, individual_tcv, individual_commission,
       worked.project_hours, worked.total_quarter_hours,
       if(delivers, u.project_hours_percentage, NULL) AS project_hours_percentage, utilization_bonus, efficiency_bonus,
       timeline_adherence_percentage, timeline_bonus, customer_satisfaction_score, customer_satisfaction_bonus,
       mbo_completed, mbo_bonus,
       round(individual_commission + mbo_bonus + customer_satisfaction_bonus + timeline_bonus + efficiency_bonus
             + utilization_bonus + recurring_business_bonus + company_booking_bonus, 5) AS total_bonus,
       TIMESTAMPTZ '2025-06-30 18:00:00+00' AS calculation_date
FROM people AS p
JOIN {{ company_booking_bonus }} AS c USING (year, quarter)
JOIN {{ recurring_business_bonus }} USING (year, quarter)
LEFT JOIN {{ project_utilization }} AS u USING (consultant_id, year, quarter)
JOIN sold USING (payee) JOIN worked USING (payee) JOIN punctual USING (payee) JOIN rated USING (payee)
