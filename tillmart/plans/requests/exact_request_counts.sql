-- The true figures that the estimates from stored summaries are held against.
WITH asked AS (FROM ${accepted_requests} WHERE dataset = 'kpis'),
counts AS (
    SELECT
        choice,
        count(transaction_id) AS line_count,
        ${revenue} AS total_revenue,
        count(DISTINCT order_id) AS orders_count,
        count(DISTINCT customer_id) AS customers_count
    FROM (SELECT DISTINCT choice FROM asked)
    LEFT JOIN ${chosen_lines} USING (choice)
    GROUP BY choice
)
SELECT request_id, counts.* EXCLUDE (choice) FROM asked JOIN counts USING (choice) ORDER BY request_id
