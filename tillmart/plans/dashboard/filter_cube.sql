SELECT
    grouping(year_month) = 1 AS all_months,
    grouping(product_category) = 1 AS all_categories,
    grouping(sales_channel) = 1 AS all_channels,
    year_month, product_category, sales_channel,
    count(*) AS line_count,
    ${revenue} AS revenue,
    ${profit} AS profit,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    count(DISTINCT order_id) AS orders_count,
    count(DISTINCT customer_id) AS customers_count
FROM ${report_lines}
GROUP BY CUBE (year_month, product_category, sales_channel)
HAVING count(*) > 0
