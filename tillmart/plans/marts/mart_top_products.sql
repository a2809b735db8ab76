SELECT
    product_id, product_name, product_category,
    ${revenue} AS revenue,
    ${profit} AS profit,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    ${mean_rating} AS avg_rating,
    ${profit_margin} AS profit_margin_pct
FROM ${report_lines}
GROUP BY ALL
ORDER BY revenue DESC, product_id, product_name, product_category NULLS FIRST
LIMIT 10
