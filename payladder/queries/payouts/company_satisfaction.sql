SELECT year, quarter, count(*) AS response_count, count(satisfaction_stars) AS rated_count,
       avg(satisfaction_stars) AS avg_stars, coalesce(avg_stars > 4.5, false) AS bonus_achieved
FROM customer_satisfaction
GROUP BY year, quarter
