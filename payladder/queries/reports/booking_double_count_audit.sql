SELECT p.year, p.quarter, count(DISTINCT deal_id) AS unique_deals, count(d.year) AS total_rows_with_collaborators,
       sum(DISTINCT cents) / 100 AS company_booking_total, sum(cents) / 100 AS tcv_total_all_consultants
FROM {{ calendar_periods }} AS p LEFT JOIN {{ deals_in_cents }} AS d USING (year, quarter)
GROUP BY ALL
