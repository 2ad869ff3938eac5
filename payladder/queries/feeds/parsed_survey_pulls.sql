-- Every pull; form and replies are null if their body is unreadable.
SELECT pull_id, form_id, fetched_at,
       CASE WHEN json_type(f) = 'OBJECT' AND (f ->> 'status') IS DISTINCT FROM 'error' THEN f END AS form,
       CASE WHEN json_type(r) = 'OBJECT' AND (r ->> 'status') IS DISTINCT FROM 'error' THEN r END AS replies
FROM (
    SELECT *, CASE WHEN json_valid(form_body) THEN form_body END::JSON AS f,
           CASE WHEN json_valid(responses_body) THEN responses_body END::JSON AS r
    FROM survey_pulls
)
