-- Each state of a table, with the versions in which it is the table's. Without a readable pull, the ratings stay.
WITH merged_hours AS MATERIALIZED {{ upsert_time_entries }}, loaded_deals AS MATERIALIZED {{ sync_deals }},
     states(versions, table_name, per_whole, year, quarter, units) AS (
    SELECT [0, 4], 'deals_report', 100, year, quarter, cents FROM {{ deals_in_cents }}
    UNION ALL
    SELECT [1, 2, 3], 'deals_report', 100, year, quarter, cents
    FROM (WITH deals_report AS (FROM loaded_deals) FROM {{ deals_in_cents }})
    UNION ALL
    SELECT [0, 1], 'consultant_report', 3600000, year, quarter, ms FROM {{ hours_in_ms }}
    UNION ALL
    SELECT [2, 3, 4], 'consultant_report', 3600000, year, quarter, ms
    FROM (WITH consultant_report AS (FROM merged_hours) FROM {{ hours_in_ms }})
    UNION ALL
    SELECT range(if(EXISTS (FROM {{ parsed_survey_pulls }} WHERE form IS NOT NULL AND replies IS NOT NULL), 3, 5)),
           'customer_satisfaction', 1, year, quarter, satisfaction_stars
    FROM customer_satisfaction
    UNION ALL
    SELECT [3, 4], 'customer_satisfaction', 1, year, quarter, satisfaction_stars FROM {{ sync_surveys }}
)
SELECT version, table_name, year, quarter, count(*) AS row_count, coalesce(sum(units), 0) / per_whole AS total
FROM (SELECT unnest(versions)::BIGINT AS version, * FROM states)
GROUP BY version, table_name, per_whole, year, quarter
