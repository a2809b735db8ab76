SELECT
    product_category, product_subcategory,
    ${revenue} AS revenue,
    ${profit} AS profit,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    round(sum((unit_price * 100)::BIGINT) / count(unit_price)) / 100 AS avg_unit_price,
    ${profit_margin} AS profit_margin_pct
FROM ${report_lines}
GROUP BY ALL
ORDER BY product_category NULLS FIRST, revenue DESC, product_subcategory NULLS FIRST
