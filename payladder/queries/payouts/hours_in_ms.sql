SELECT *, round(logged_hours * 3600000)::BIGINT AS ms FROM consultant_report
