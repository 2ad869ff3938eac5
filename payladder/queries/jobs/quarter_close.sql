WITH loaded_deals AS MATERIALIZED {{ sync_deals }},
     loaded_hours AS MATERIALIZED {{ upsert_time_entries }},
     loaded_ratings AS MATERIALIZED {{ sync_surveys }}
FROM (
    WITH deals_report AS (FROM loaded_deals), consultant_report AS (FROM loaded_hours),
         customer_satisfaction AS (FROM loaded_ratings),
         time_master AS (SELECT 2025::BIGINT AS year, 2::BIGINT AS quarter)
    FROM {{ quarterly_bonuses }}
)
