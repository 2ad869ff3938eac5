SELECT page_id, position, deal_id, dealname, amount, closedate, dealstage, owner_id, deal_currency_code, createdate,
       hs_deal_stage_probability, hs_analytics_source, next_cursor
FROM {{ deal_records }}
