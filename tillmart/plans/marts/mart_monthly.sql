SELECT
    order_year, order_month, year_month,
    ${revenue} AS revenue,
    ${profit} AS profit,
    count(DISTINCT order_id) AS orders_count,
    count(DISTINCT customer_id) AS customers_count,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    ${mean_rating} AS avg_rating,
    ${profit_margin} AS profit_margin_pct
FROM ${report_lines}
GROUP BY ALL
ORDER BY order_year, order_month
