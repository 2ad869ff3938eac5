-- The responses in every readable list of responses.
SELECT pull_id, position, form_id, record ->> 'responseId' AS response_id, record ->> 'lastSubmittedTime' AS submitted,
       CASE WHEN regexp_full_match(submitted, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
            THEN try_cast(submitted AS TIMESTAMPTZ) END AS submitted_at,
       record -> 'answers' AS answers
FROM (
    SELECT pull_id, form_id, unnest(replies -> '$.responses[*]') AS record,
           generate_subscripts(replies -> '$.responses[*]', 1) - 1 AS position
    FROM {{ parsed_survey_pulls }}
)
