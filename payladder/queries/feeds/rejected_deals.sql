SELECT page_id, position, deal_id, fault AS reason FROM {{ deal_records }}
WHERE dealstage = 'closedwon' AND fault IS NOT NULL
UNION ALL
SELECT page_id, -1, NULL, 'unreadable_page' FROM {{ parsed_deal_pages }} WHERE doc IS NULL
