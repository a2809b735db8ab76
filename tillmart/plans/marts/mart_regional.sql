SELECT
    country, region,
    ${revenue} AS revenue,
    ${profit} AS profit,
    count(DISTINCT order_id) AS orders_count,
    count(DISTINCT customer_id) AS customers_count,
    ${profit_margin} AS profit_margin_pct,
    ${order_value} AS aov
FROM ${report_lines}
GROUP BY ALL
ORDER BY country NULLS FIRST, revenue DESC, region NULLS FIRST
