FROM consultant_report
UNION ALL BY NAME
SELECT * EXCLUDE (latest, earliest, last_sound)
FROM {{ sound_entry_hours }} ANTI JOIN consultant_report USING (report_id)
WHERE latest
