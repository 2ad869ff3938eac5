FROM (VALUES
    ('consultant_master', (SELECT count(*) FROM consultant_master)),
    ('consultant_projects_master', (SELECT count(*) FROM consultant_projects_master)),
    ('consultant_report', (SELECT count(*) FROM consultant_report)),
    ('customer_satisfaction', (SELECT count(*) FROM customer_satisfaction)),
    ('deals_report', (SELECT count(*) FROM deals_report)),
    ('time_master', (SELECT count(*) FROM time_master))
) AS counts(table_name, total_rows)
