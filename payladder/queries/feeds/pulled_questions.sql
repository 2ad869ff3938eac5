-- The questions in every readable form definition.
SELECT pull_id, form_id, position, item ->> '$.questionItem.question.questionId' AS question_id,
       item ->> 'title' AS title
FROM (
    SELECT *, unnest(form -> '$.items[*]') AS item, generate_subscripts(form -> '$.items[*]', 1) - 1 AS position
    FROM {{ parsed_survey_pulls }}
)
WHERE question_id IS NOT NULL
