SELECT year, quarter, deal_id, deal_name, printed AS deal_value,
       string_agg(coalesce(tag, 'OTHER') || ': ' || consultant_id, ', ' ORDER BY participation_type NULLS FIRST,
           consultant_id)
           AS participants,
       count(*) AS participant_count
FROM {{ printed_deals }}
LEFT JOIN (VALUES ('Owner', 'OWNER'), ('Collaborator', 'COLLAB')) AS tags(participation_type, tag)
    USING (participation_type)
GROUP BY ALL
