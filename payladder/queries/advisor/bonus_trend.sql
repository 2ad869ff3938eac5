WITH paid AS (
    SELECT consultant_id, year, quarter, 4 * year + quarter AS n, sum(total_bonus::DECIMAL(18, 5)) AS amount
    FROM {{ quarterly_bonuses }}
    WHERE total_bonus IS NOT NULL
    GROUP BY ALL
)
SELECT own.consultant_id, own.year, own.quarter, own.amount::DOUBLE AS bonus,
       (max(other.amount) FILTER (other.n = own.n - 1))::DOUBLE AS previous_bonus,
       (max(own.amount - other.amount) FILTER (other.n = own.n - 1))::DOUBLE AS bonus_change,
       (sum(other.amount) FILTER (other.year = own.year))::DOUBLE AS year_to_date,
       (sum(other.amount) FILTER (other.n > own.n - 4))::DOUBLE AS last_four_quarters
FROM paid AS own JOIN paid AS other ON own.consultant_id = other.consultant_id AND other.n <= own.n
GROUP BY ALL
