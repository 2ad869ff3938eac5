SELECT *, round(deal_amount * 100)::BIGINT AS cents FROM deals_report
