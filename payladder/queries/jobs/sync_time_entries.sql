FROM consultant_report
UNION ALL
FROM {{ normalize_time_entries }} ANTI JOIN consultant_report USING (report_id)
WHERE report_id IN (
    SELECT 'CLK_' || entry_id FROM {{ entry_records }}
    WHERE latest AND epoch_ms(start_ms) BETWEEN TIMESTAMP '2025-06-23 18:00:00' AND TIMESTAMP '2025-06-30 18:00:00'
)
