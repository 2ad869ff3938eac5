FROM {{ quarterly_bonuses }}
WHERE consultant_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY consultant_id
    ORDER BY year DESC, quarter DESC, total_bonus DESC NULLS LAST, plan_type NULLS LAST, consultant_name NULLS LAST
) = 1
