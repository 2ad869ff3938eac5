SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS change
FROM (SELECT *, 1 AS sign FROM {{ upsert_time_entries }} UNION ALL SELECT *, -1 FROM consultant_report)
GROUP BY ALL
HAVING sum(sign) <> 0
