-- The three fields of each response in its form's latest wholly readable pull.
WITH asked AS (
    SELECT pull_id, field, fallback,
           (SELECT arg_min(question_id, position) FROM {{ pulled_questions }} AS q
            WHERE q.pull_id = p.pull_id AND contains(lower(title), lower(wording))) AS question_id
    FROM (
        SELECT pull_id FROM {{ parsed_survey_pulls }} WHERE form IS NOT NULL AND replies IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY form_id ORDER BY fetched_at DESC, pull_id DESC) = 1
    ) AS p,
    (VALUES ('project', 'Nombre del Proyecto', ''), ('client', 'Cliente', ''), ('stars', 'Calificación General', '0'))
        AS fields(field, wording, fallback)
)
SELECT *, answers -> ('$."' || question_id || '"') AS given,
       CASE WHEN (given ->> 'textAnswers') IS NOT NULL THEN 'text'
            WHEN (given ->> 'scaleAnswer') IS NOT NULL THEN 'scale'
            WHEN (given ->> 'choiceAnswers') IS NOT NULL THEN 'choice' ELSE 'default' END AS answer_kind,
       CASE answer_kind WHEN 'text' THEN given ->> '$.textAnswers.answers[0].value'
            WHEN 'scale' THEN given ->> '$.scaleAnswer.answer'
            WHEN 'choice' THEN given ->> '$.choiceAnswers.answers[0].value' ELSE fallback END AS answer_value
FROM {{ pulled_responses }} JOIN asked USING (pull_id)
