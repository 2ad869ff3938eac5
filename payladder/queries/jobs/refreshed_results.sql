-- What any series of refreshes must end with, stated as a single one at the instant in the table run_time.
WITH due_pages AS (FROM deal_pages WHERE fetched_at <= (FROM run_time)),
     due_details AS (FROM deal_details WHERE fetched_at <= (FROM run_time)),
     due_entries AS (FROM time_entry_pages WHERE fetched_at <= (FROM run_time)),
     due_pulls AS (FROM survey_pulls WHERE fetched_at <= (FROM run_time))
FROM (
    WITH deal_pages AS (FROM due_pages), deal_details AS (FROM due_details),
         time_entry_pages AS (FROM due_entries), survey_pulls AS (FROM due_pulls),
    standing AS MATERIALIZED (
        FROM {{ deal_records }}
        WHERE deal_id IS NOT NULL AND (dealstage IS DISTINCT FROM 'closedwon' OR fault IS NULL)
        QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
    ), participants AS (
        SELECT deal_id, coalesce(consultant_id, 'UNKNOWN') AS consultant_id
        FROM standing LEFT JOIN identity_map ON owner_id = source_key
        UNION ALL
        SELECT deal_id, consultant_id FROM {{ read_deal_collaborators }}
    ), refreshed_deals AS MATERIALIZED (
        FROM deals_report ANTI JOIN standing USING (deal_id)
        UNION ALL BY NAME
        SELECT deal_id, consultant_id, year(close_date) AS year, quarter(close_date) AS quarter, deal_amount,
               is_recurring_business
        FROM standing JOIN participants USING (deal_id) WHERE dealstage = 'closedwon'
    ), entries AS MATERIALIZED (FROM {{ sound_entry_hours }} WHERE last_sound),
    refreshed_hours AS MATERIALIZED (
        FROM consultant_report ANTI JOIN entries USING (report_id) UNION ALL BY NAME FROM entries
    ), refreshed_ratings AS MATERIALIZED (FROM customer_satisfaction UNION ALL BY NAME FROM {{ sync_surveys }})
    FROM (
        WITH deals_report AS (FROM refreshed_deals), consultant_report AS (FROM refreshed_hours),
             customer_satisfaction AS (FROM refreshed_ratings)
        FROM {{ quarterly_bonuses }}
    )
)
