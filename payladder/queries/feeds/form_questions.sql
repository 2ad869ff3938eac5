SELECT form_id, position, question_id, title
FROM {{ pulled_questions }}
WHERE pull_id IN (
    SELECT pull_id FROM {{ parsed_survey_pulls }} WHERE form IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY form_id ORDER BY fetched_at DESC, pull_id DESC) = 1
)
