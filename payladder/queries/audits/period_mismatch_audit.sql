SELECT table_name, record_id, record_date, year, quarter, count(*) AS row_count
FROM (
    SELECT 'deals_report' AS table_name, deal_id AS record_id, close_date AS record_date, year, quarter, 0 AS slack
    FROM deals_report
    UNION ALL SELECT 'consultant_report', report_id, week_start_date, year, quarter, 6 FROM consultant_report
    UNION ALL SELECT 'customer_satisfaction', satisfaction_id, survey_date, year, quarter, 0 FROM customer_satisfaction
)
WHERE record_date IS NOT NULL
  AND (year = year(record_date) AND quarter = quarter(record_date)
       OR year = year(record_date + slack) AND quarter = quarter(record_date + slack)) IS NOT TRUE
GROUP BY ALL
