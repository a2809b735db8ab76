WITH opening AS (
    SELECT
        printf('%d-%02d', order_year, month(order_date)) AS year_month,
        sum(sales_amount) AS revenue,
        bool_or(transaction_id IN (SELECT transaction_id FROM transaction_feed)) AS is_touched
    FROM ${distinct_lines}
    GROUP BY year_month
),
merged AS (
    SELECT
        printf('%d-%02d', order_year, month(order_date)) AS year_month,
        count(*) AS line_count,
        coalesce(sum(sales_amount), 0)::DOUBLE AS revenue,
        coalesce(sum(profit), 0)::DOUBLE AS profit,
        coalesce(sum(quantity), 0)::BIGINT AS units_sold,
        count(DISTINCT order_id) AS orders_count,
        count(DISTINCT customer_id) AS customers_count,
        count(feed_id) > 0 AS is_fed
    FROM ${feed_upsert}
    GROUP BY year_month
)
SELECT
    merged.* EXCLUDE (is_fed),
    is_fed OR coalesce(is_touched, false) AS is_restated,
    coalesce(opening.revenue, 0)::DOUBLE AS revenue_before
FROM merged
LEFT JOIN opening USING (year_month)
