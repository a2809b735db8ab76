SELECT metric, min(year_month) AS first_month, max(year_month) AS last_month, list(point ORDER BY year_month) AS points
FROM (
    SELECT
        year_month,
        unnest(['revenue', 'profit', 'orders_count', 'customers_count']) AS metric,
        unnest([revenue, profit, orders_count, customers_count]) AS point
    FROM ${mart_monthly}
)
GROUP BY metric
HAVING count(*) >= 2
