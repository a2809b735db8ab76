WITH asked AS (FROM ${accepted_requests} WHERE dataset = 'payments'),
paid AS (SELECT choice, payment_method, transaction_id, sales_cents FROM ${chosen_lines}),
records AS (
    SELECT choice, payment_method, count(DISTINCT transaction_id) AS transaction_count, ${revenue} AS revenue
    FROM paid
    GROUP BY ALL
),
answers AS (
    SELECT request_id, records.* EXCLUDE (choice),
        round(10000 * transaction_count / overall) / 100 AS share_of_transactions_pct
    FROM asked
    JOIN records USING (choice)
    JOIN (SELECT choice, count(DISTINCT transaction_id) AS overall FROM paid GROUP BY choice) USING (choice)
)
SELECT *, (row_number() OVER in_order)::INT AS record_no FROM answers
WINDOW in_order AS (
    PARTITION BY request_id ORDER BY revenue DESC, payment_method
)
