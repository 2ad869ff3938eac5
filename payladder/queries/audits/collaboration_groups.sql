WITH RECURSIVE shares AS (FROM {{ deals_in_cents }} WHERE deal_id IS NOT NULL AND consultant_id <> 'UNKNOWN'),
links AS (SELECT DISTINCT a.consultant_id AS one, b.consultant_id AS other FROM shares AS a JOIN shares AS b
    USING (deal_id)),
reach(consultant_id, found) AS (
    SELECT one, one FROM links
    UNION
    SELECT other, found FROM reach JOIN links ON consultant_id = one WHERE found < other
),
members AS (SELECT consultant_id, min(found) AS group_id FROM reach GROUP BY ALL),
totals AS (
    SELECT group_id, coalesce(sum(credit), 0) / 100 AS group_credit, coalesce(sum(booking), 0) / 100 AS group_booking
    FROM (
        SELECT group_id, deal_id, sum(cents) AS credit, max(cents) AS booking
        FROM shares JOIN members USING (consultant_id) GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT consultant_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, group_credit, group_booking
FROM members JOIN totals USING (group_id)
