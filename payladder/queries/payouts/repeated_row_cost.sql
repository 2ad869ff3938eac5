WITH people AS MATERIALIZED (SELECT DISTINCT * FROM consultant_master),
     sales AS MATERIALIZED (SELECT DISTINCT * FROM deals_report),
     staffing AS MATERIALIZED (SELECT DISTINCT * FROM consultant_projects_master),
     logged AS MATERIALIZED (SELECT DISTINCT * FROM consultant_report),
     ratings AS MATERIALIZED (SELECT DISTINCT * FROM customer_satisfaction)
SELECT consultant_id, year, quarter, actual::DOUBLE AS paid, due::DOUBLE AS paid_without_repeats,
       (actual - due)::DOUBLE AS overpaid
FROM (
    SELECT consultant_id, year, quarter, sum(total_bonus::DECIMAL(18, 5)) AS actual
    FROM {{ quarterly_bonuses }} GROUP BY ALL
) JOIN (
    WITH consultant_master AS (FROM people), deals_report AS (FROM sales), consultant_report AS (FROM logged),
         consultant_projects_master AS (FROM staffing), customer_satisfaction AS (FROM ratings)
    SELECT consultant_id, year, quarter, sum(total_bonus::DECIMAL(18, 5)) AS due
    FROM {{ quarterly_bonuses }} GROUP BY ALL
) USING (consultant_id, year, quarter)
WHERE actual <> due
