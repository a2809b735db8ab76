SELECT
    product_category,
    ${revenue} AS revenue,
    ${profit} AS profit,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    count(DISTINCT order_id) AS orders_count,
    round(10000 * sum(is_returned) / count(*)) / 100 AS return_rate_pct,
    ${profit_margin} AS profit_margin_pct
FROM ${report_lines}
GROUP BY ALL
ORDER BY revenue DESC, product_category NULLS FIRST
