-- Every readable detail of a deal, with its distinct collaborators.
SELECT request_id, fetched_at, doc ->> 'id' AS deal_id,
       list_distinct([nullif(trim(piece, ' '), '')
                      FOR piece IN string_split(coalesce(doc ->> '$.properties.deal_collaborators', ''), ';')])
                          AS owner_ids
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc FROM deal_details)
WHERE (doc ->> 'status') IS DISTINCT FROM 'error' AND (doc ->> 'id') IS NOT NULL
