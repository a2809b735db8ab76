SELECT
    sales_channel,
    ${revenue} AS revenue,
    ${profit} AS profit,
    count(DISTINCT order_id) AS orders_count,
    ${mean_delivery_days} AS avg_delivery_days,
    ${profit_margin} AS profit_margin_pct,
    coalesce(round(10000 * sum(sales_cents) / nullif(sum(sum(sales_cents)) OVER (), 0)) / 100, 0)
        AS pct_of_total_revenue
FROM ${report_lines}
GROUP BY sales_channel
ORDER BY revenue DESC, sales_channel NULLS FIRST
