SELECT
    customer_segment,
    count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT order_id) AS orders_count,
    ${revenue} AS revenue,
    ${profit} AS profit,
    ${profit_margin} AS profit_margin_pct,
    ${order_value} AS aov
FROM ${report_lines}
GROUP BY ALL
ORDER BY revenue DESC, customer_segment NULLS FIRST
