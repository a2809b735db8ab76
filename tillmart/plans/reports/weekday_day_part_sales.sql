SELECT
    store_id, day_name, day_part,
    count(*) AS line_count,
    count(DISTINCT order_id) AS orders_count,
    ${revenue} AS revenue,
    coalesce(round(10000 * sum(sales_cents) / nullif(sum(sum(sales_cents)) OVER (PARTITION BY store_id), 0)) / 100, 0)
        AS store_share_pct
FROM ${report_lines}
GROUP BY store_id, day_name, day_part
