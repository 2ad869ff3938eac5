SELECT * EXCLUDE (first_week, last_week) FROM {{ hours_coverage }}
