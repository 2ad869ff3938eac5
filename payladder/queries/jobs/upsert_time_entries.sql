WITH batch AS {{ normalize_time_entries }}
FROM consultant_report ANTI JOIN batch USING (report_id)
UNION ALL
FROM batch
