WITH listed_once AS MATERIALIZED (SELECT DISTINCT * FROM consultant_projects_master), results AS MATERIALIZED (
    SELECT false AS restated, * FROM {{ quarterly_bonuses }}
    UNION ALL
    SELECT true, * FROM (WITH consultant_projects_master AS (FROM listed_once) FROM {{ quarterly_bonuses }})
)
FROM {{ component_changes }}
