-- Each current response with its three values and its fault.
SELECT *, try_cast(regexp_extract(rating, '^ *([+-]?\d{1,13}) *$', 1) AS BIGINT) AS stars,
       CASE WHEN response_id IS NULL THEN 'missing_id' WHEN submitted_at IS NULL THEN 'bad_time'
            WHEN project_name || client_name || rating IS NULL THEN 'empty_answer'
            WHEN stars IS NULL THEN 'bad_rating' END AS fault
FROM (
    SELECT form_id, position, response_id, submitted, submitted_at,
           max(answer_value) FILTER (field = 'project') AS project_name,
           max(answer_value) FILTER (field = 'client') AS client_name,
           max(answer_value) FILTER (field = 'stars') AS rating
    FROM {{ current_answers }}
    GROUP BY ALL
)
