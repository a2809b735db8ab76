SELECT
    customer_id,
    count(*) AS line_count,
    coalesce(sum(sales_amount), 0)::DOUBLE AS revenue,
    min(order_date) AS first_date,
    max(order_date) AS last_date,
    first(transaction_id ORDER BY order_date, order_time NULLS FIRST, transaction_id) AS first_transaction_id
FROM ${distinct_sales}
WHERE customer_id IS NOT NULL
GROUP BY customer_id
