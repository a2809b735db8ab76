WITH classed AS (
    SELECT *, CASE
        WHEN customer_id IS NULL THEN 'unknown'
        WHEN order_date = min(order_date) OVER (PARTITION BY customer_id) THEN 'first'
        ELSE 'repeat'
    END AS purchase_kind
    FROM ${report_lines}
)
SELECT
    order_year, sales_channel, purchase_kind,
    count(DISTINCT order_id) AS orders_count,
    count(DISTINCT customer_id) AS customers_count,
    ${revenue} AS revenue,
    ${profit} AS profit,
    ${order_value} AS aov,
    round(10000 * sum(has_discount) / count(*)) / 100 AS discount_frequency_pct
FROM classed
GROUP BY ALL
