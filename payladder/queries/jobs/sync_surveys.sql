SELECT 'SAT_' || response_id AS satisfaction_id,
       coalesce((SELECT arg_min(r.project_id, priority) FROM project_rules AS r
                 WHERE feed = 'survey' AND contains(lower(project_name), lower(keyword))), 'PROJ_UNKNOWN')
                     AS project_id,
       client_name, project_name, stars AS satisfaction_stars, try_cast(submitted[:10] AS DATE) AS survey_date,
       quarter(survey_date) AS quarter, year(survey_date) AS year
FROM {{ current_responses }}
WHERE fault IS NULL
