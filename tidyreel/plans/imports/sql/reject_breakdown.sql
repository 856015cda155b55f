SELECT reject_reason, count(*) AS rejected_count
FROM ${judged_orders}
WHERE reject_reason IS NOT NULL
GROUP BY ALL
ORDER BY 2 DESC, 1
