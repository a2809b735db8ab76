WITH years AS (
    SELECT
        order_year,
        ${revenue} AS revenue,
        ${profit} AS profit,
        count(DISTINCT order_id) AS orders_count,
        count(DISTINCT transaction_id) AS transaction_count,
        count(DISTINCT customer_id) AS customers_count,
        round(100 * transaction_count / orders_count) / 100 AS lines_per_order
    FROM ${report_lines}
    GROUP BY order_year
)
SELECT y.*, round(10000 * round(100 * (y.revenue - p.revenue)) / nullif(abs(round(100 * p.revenue)), 0)) / 100
    AS growth_pct
FROM years y
LEFT JOIN years p ON p.order_year = y.order_year - 1
