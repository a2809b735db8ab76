SELECT
    order_date, sales_channel,
    count(*) AS line_count,
    coalesce(sum(sales_amount), 0)::DOUBLE AS revenue,
    coalesce(sum(profit), 0)::DOUBLE AS profit,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold
FROM ${distinct_sales}
GROUP BY ALL
