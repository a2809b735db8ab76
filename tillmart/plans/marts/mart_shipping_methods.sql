SELECT shipping_method, count(*) AS count, ${mean_delivery_days} AS avg_days, ${revenue} AS revenue
FROM ${report_lines}
GROUP BY ALL
ORDER BY shipping_method NULLS FIRST
