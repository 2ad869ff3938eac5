WITH RECURSIVE links AS (
    SELECT pull_id, page_id, after_cursor, doc ->> '$.paging.next.after' AS next_cursor,
           coalesce(json_array_length(doc, '$.results'), 0)::BIGINT AS records
    FROM {{ parsed_deal_pages }}
    WHERE doc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pull_id, after_cursor ORDER BY fetched_at DESC, page_id DESC) = 1
),
walk(pull_id, seen, wanted, total) AS (
    SELECT pull_id, [page_id], next_cursor, records FROM links WHERE after_cursor IS NULL
    UNION ALL
    SELECT w.pull_id, list_append(seen, page_id), next_cursor, total + records
    FROM walk AS w JOIN links AS l ON w.pull_id = l.pull_id AND wanted = after_cursor
    WHERE NOT list_contains(seen, page_id)
),
ends AS (FROM walk QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY pull_id))
SELECT p.pull_id,
       CASE WHEN seen IS NULL THEN 'broken' WHEN wanted IS NULL THEN 'complete'
            WHEN again.page_id IS NULL THEN 'broken' ELSE 'loop' END AS status,
       coalesce(len(seen), 0) AS pages_reached, coalesce(total, 0) AS records_reached,
       (SELECT count(*) FROM links WHERE links.pull_id = p.pull_id) - coalesce(len(seen), 0) AS pages_unreached,
       if(again.page_id IS NULL, wanted, NULL) AS missing_cursor
FROM (SELECT DISTINCT pull_id FROM deal_pages) AS p
LEFT JOIN ends USING (pull_id)
LEFT JOIN links AS again ON again.pull_id = p.pull_id AND again.after_cursor = wanted
