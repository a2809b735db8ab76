WITH sold AS (SELECT *, date_trunc('month', order_date) AS sold_in FROM ${report_lines}),
months AS (SELECT unnest(generate_series(min(sold_in), max(sold_in), INTERVAL 1 MONTH)) AS ends FROM sold),
windows AS (SELECT ends, unnest([3, 6, 12]) AS window_months FROM months)
SELECT
    strftime(ends, '%Y-%m') AS end_month,
    window_months,
    count(DISTINCT order_id) AS orders_count,
    count(DISTINCT customer_id) AS customers_count,
    ${revenue} AS revenue
FROM windows
LEFT JOIN sold ON sold_in <= ends AND sold_in > ends - to_months(window_months)
GROUP BY ALL
