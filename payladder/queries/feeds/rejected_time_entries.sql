SELECT page_id, position, entry_id, fault AS reason FROM {{ entry_records }} WHERE fault IS NOT NULL
UNION ALL
SELECT page_id, -1, NULL, 'unreadable_page' FROM {{ parsed_time_pages }} WHERE doc IS NULL
