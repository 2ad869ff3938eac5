SELECT year, quarter, consultant_id, consultant_name, plan_type, total_bonus,
       avg(total_bonus) OVER peers AS avg_total_bonus,
       avg(project_hours) OVER peers AS avg_project_hours, avg(individual_tcv) OVER peers AS avg_individual_tcv,
       count(*) OVER peers AS total_consultants, 100 * total_bonus / avg_total_bonus AS bonus_percentage,
       total_bonus::DECIMAL(18, 5) * count(total_bonus) OVER peers > sum(total_bonus::DECIMAL(18, 5)) OVER peers
           AS is_above_average
FROM {{ quarterly_bonuses }}
WINDOW peers AS (PARTITION BY year, quarter, plan_type)
