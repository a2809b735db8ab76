SELECT delivery_speed_category, count(*) AS count, ${mean_delivery_days} AS avg_days
FROM ${report_lines}
GROUP BY ALL
ORDER BY delivery_speed_category
