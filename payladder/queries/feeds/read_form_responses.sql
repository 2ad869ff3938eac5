SELECT pull_id, position, form_id, response_id, submitted_at, coalesce(len(json_keys(answers)), 0) AS answer_count
FROM {{ pulled_responses }}
