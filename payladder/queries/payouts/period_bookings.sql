-- Each calendar period's unique deals, totalled in cents.
SELECT year, quarter, count(listed) AS deals, sum(cents) AS booked,
       coalesce(sum(cents) FILTER (is_recurring_business), 0) AS recurring
FROM {{ calendar_periods }}
LEFT JOIN (SELECT DISTINCT year, quarter, deal_id, cents, is_recurring_business, true AS listed
    FROM {{ deals_in_cents }})
    USING (year, quarter)
GROUP BY ALL
