SELECT year, quarter, plan_type, count(*) AS consultant_count, avg(total_bonus) AS avg_bonus,
       max(total_bonus) AS max_bonus,
       min(total_bonus) AS min_bonus, avg(company_target_achievement_pct) AS avg_company_achievement,
       coalesce(avg(project_hours_percentage), 0) AS avg_efficiency
FROM {{ quarterly_bonuses }}
GROUP BY ALL
