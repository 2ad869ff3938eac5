SELECT page_id, position, request_id, deal_id, len(owner_ids) AS collaborator_count
FROM {{ deal_records }} AS r JOIN {{ detail_records }} AS d USING (deal_id)
WHERE dealstage = 'closedwon' AND d.fetched_at BETWEEN r.fetched_at AND r.fetched_at + INTERVAL 24 HOURS
