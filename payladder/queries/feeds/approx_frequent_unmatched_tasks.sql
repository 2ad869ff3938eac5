SELECT task_name, count(*) AS approx_count, (sum(approx_count) OVER ())::BIGINT AS unmatched_total
FROM {{ unmatched_entries }}
GROUP BY task_name
QUALIFY 200 * approx_count >= unmatched_total
