SELECT year, quarter, consultant_id, consultant_name, plan_type, count(DISTINCT deal_id) AS deals_participated,
       sum(cents) / 100 AS tcv_individual, sum(if(is_recurring_business, cents, 0)) / 100 AS recurring_tcv,
       string_agg(deal_name || ' (' || printed || ') - ' || participation_type, '; '
                  ORDER BY cents DESC, deal_id NULLS FIRST, participation_type, deal_name) AS deals_detail
FROM {{ printed_deals }} JOIN consultant_master USING (consultant_id)
GROUP BY ALL
