WITH customers AS (
    SELECT
        customer_id,
        min(order_date) AS first_date,
        max(order_date) AS last_date,
        ((SELECT max(order_date) FROM transaction_lines) - max(order_date))::INT AS recency_days,
        count(DISTINCT order_id) AS orders_count,
        ${revenue} AS revenue,
        ${profit} AS profit
    FROM ${report_lines}
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS spend_score
FROM customers
