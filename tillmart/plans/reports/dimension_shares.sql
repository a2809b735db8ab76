WITH sold AS ${report_lines},
labelled AS (
    SELECT
        *,
        unnest(['category', 'age_group', 'channel', 'segment']) AS dimension,
        unnest([product_category, age_group, sales_channel, customer_segment]) AS group_label
    FROM sold
)
SELECT
    dimension, group_label,
    ${revenue} AS revenue,
    count(DISTINCT order_id) AS orders_count,
    count(DISTINCT customer_id) AS customers_count,
    coalesce(round(10000 * sum(sales_cents) / (SELECT nullif(sum(sales_cents), 0) FROM sold)) / 100, 0) AS revenue_pct,
    round(10000 * orders_count / (SELECT count(DISTINCT order_id) FROM sold)) / 100 AS orders_pct,
    coalesce(round(10000 * customers_count / (SELECT nullif(count(DISTINCT customer_id), 0) FROM sold)) / 100, 0)
        AS customers_pct,
    ${order_value} AS aov
FROM labelled
GROUP BY dimension, group_label
