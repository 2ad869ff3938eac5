SELECT deal_id, row_count, booked_versions, owner_rows, booked_amount, excess_amount
FROM (
    SELECT deal_id, count(*) AS row_count, count(*) FILTER (participation_type = 'Owner') AS owner_rows
    FROM deals_report GROUP BY ALL
) JOIN (
    SELECT deal_id, count(*) AS booked_versions, sum(cents) / 100 AS booked_amount,
           (sum(cents) - max(cents)) / 100 AS excess_amount
    FROM (SELECT DISTINCT deal_id, year, quarter, cents, is_recurring_business FROM {{ deals_in_cents }}) GROUP BY ALL
) USING (deal_id)
WHERE booked_versions > 1 OR owner_rows <> 1
