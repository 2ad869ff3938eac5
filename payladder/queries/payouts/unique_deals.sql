SELECT DISTINCT year, quarter, deal_id, cents / 100 AS deal_amount, is_recurring_business FROM {{ deals_in_cents }}
