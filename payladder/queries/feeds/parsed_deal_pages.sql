-- Every CRM page; doc is null if its body is unreadable.
SELECT * EXCLUDE (doc), CASE
       WHEN json_type(doc) = 'OBJECT' AND (doc ->> 'status') IS DISTINCT FROM 'error' THEN doc END AS doc
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc FROM deal_pages)
