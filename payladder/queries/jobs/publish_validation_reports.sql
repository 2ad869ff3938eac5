SELECT 'consultant_roster' AS report_name, count(*) AS row_count FROM {{ consultant_roster }}
UNION ALL SELECT 'table_row_counts', count(*) FROM {{ table_row_counts }}
UNION ALL SELECT 'tcv_by_consultant', count(*) FROM {{ tcv_by_consultant }} WHERE year = 2025 AND quarter = 2
UNION ALL SELECT 'hours_by_consultant', count(*) FROM {{ hours_by_consultant }} WHERE year = 2025 AND quarter = 2
UNION ALL SELECT 'project_effective_hours', count(*) FROM {{ project_effective_hours }}
    WHERE year = 2025 AND quarter = 2
UNION ALL SELECT 'booking_double_count_audit', count(*) FROM {{ booking_double_count_audit }}
    WHERE year = 2025 AND quarter = 2
UNION ALL SELECT 'satisfaction_responses', count(*) FROM {{ satisfaction_responses }}
UNION ALL SELECT 'tcv_detail', count(*) FROM {{ tcv_detail }} WHERE year = 2025 AND quarter = 2
UNION ALL SELECT 'company_booking_summary', count(*) FROM {{ company_booking_summary }}
    WHERE year = 2025 AND quarter = 2
UNION ALL SELECT 'deal_participants', count(*) FROM {{ deal_participants }} WHERE year = 2025 AND quarter = 2
UNION ALL SELECT 'hours_coverage', count(*) FROM {{ hours_coverage }} WHERE year = 2025 AND quarter = 2
UNION ALL SELECT 'sow_compliance', count(*) FROM {{ sow_compliance }} WHERE year = 2025 AND quarter = 2
UNION ALL SELECT 'executive_summary', count(*) FROM {{ executive_summary }} WHERE year = 2025 AND quarter = 2
UNION ALL SELECT 'payout_statement', count(*) FROM {{ payout_statement }} WHERE year = 2025 AND quarter = 2
