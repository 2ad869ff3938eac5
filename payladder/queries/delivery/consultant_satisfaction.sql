SELECT year, quarter, consultant_id, count(*) AS rating_count, count(DISTINCT project_id) AS project_count,
       avg(satisfaction_stars) AS avg_stars, company.avg_stars AS company_avg_stars,
       2 * sum(satisfaction_stars) > 9 * count(*) AS own_score_qualifies
FROM customer_satisfaction
JOIN (SELECT DISTINCT project_id, consultant_id FROM consultant_projects_master) USING (project_id)
JOIN {{ company_satisfaction }} AS company USING (year, quarter)
WHERE satisfaction_stars IS NOT NULL AND consultant_id IS NOT NULL
GROUP BY ALL
