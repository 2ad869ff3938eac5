SELECT consultant_id, plan_type, year, quarter, deal_id, coalesce(sum(cents), 0) / 100 AS credited_amount,
       commission_rate, roster_listings, credited_amount * commission_rate * roster_listings + 0 AS commission
FROM {{ deals_in_cents }}
JOIN (SELECT *, count(*) AS roster_listings FROM {{ individual_commission }} WHERE plan_type = 'Sales' GROUP BY ALL)
    USING (consultant_id, year, quarter)
GROUP BY consultant_id, plan_type, year, quarter, deal_id, commission_rate, roster_listings
