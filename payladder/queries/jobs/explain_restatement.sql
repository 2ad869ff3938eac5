WITH run_time AS (SELECT TIMESTAMPTZ '2025-06-30 18:00:00Z'), results AS MATERIALIZED (
    SELECT false AS restated, * FROM {{ quarterly_bonuses }} UNION ALL SELECT true, * FROM {{ refreshed_results }}
)
FROM {{ component_changes }}
