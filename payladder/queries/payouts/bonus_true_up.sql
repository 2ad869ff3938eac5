WITH merged AS MATERIALIZED {{ upsert_time_entries }},
     revised AS (WITH consultant_report AS (FROM merged) FROM {{ quarterly_bonuses }})
SELECT DISTINCT consultant_id, plan_type, year, quarter, b.total_bonus AS total_before, a.total_bonus AS total_after,
       a.utilization_bonus - b.utilization_bonus AS utilization_change,
       a.efficiency_bonus - b.efficiency_bonus AS efficiency_change, a.total_bonus - b.total_bonus AS adjustment
FROM {{ quarterly_bonuses }} AS b JOIN revised AS a USING (consultant_id, plan_type, year, quarter)
WHERE a.utilization_bonus <> b.utilization_bonus OR a.efficiency_bonus <> b.efficiency_bonus
