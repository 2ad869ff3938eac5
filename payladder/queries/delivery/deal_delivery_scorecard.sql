WITH sold AS (SELECT DISTINCT deal_id, project_id FROM consultant_projects_master WHERE project_id IS NOT NULL)
SELECT deal_id, deal_amount, project_count, coalesce(spent, 0) / 3600000 AS hours_logged,
       if(spent > 0, deal_amount / hours_logged, NULL) AS amount_per_hour, coalesce(ratings, 0) AS rating_count,
       avg_stars
FROM (SELECT deal_id, max(deal_amount) AS deal_amount FROM deals_report GROUP BY ALL)
JOIN (SELECT deal_id, count(*) AS project_count FROM sold GROUP BY ALL) USING (deal_id)
LEFT JOIN (SELECT deal_id, sum(ms) AS spent FROM sold JOIN {{ hours_in_ms }} USING (project_id) GROUP BY ALL)
    USING (deal_id)
LEFT JOIN (
    SELECT deal_id, count(satisfaction_stars) AS ratings, avg(satisfaction_stars) AS avg_stars
    FROM sold JOIN customer_satisfaction USING (project_id) GROUP BY ALL
) USING (deal_id)
