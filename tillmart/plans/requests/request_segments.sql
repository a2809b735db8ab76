WITH asked AS (FROM ${accepted_requests} WHERE dataset = 'segments'),
records AS (
    SELECT
        choice, customer_segment,
        count(DISTINCT customer_id) AS customer_count,
        count(DISTINCT order_id) AS orders_count,
        ${revenue} AS revenue,
        ${profit} AS profit,
        ${profit_margin} AS profit_margin_pct,
        ${order_value} AS aov
    FROM ${chosen_lines}
    GROUP BY ALL
),
answers AS (
    SELECT request_id, records.* EXCLUDE (choice) FROM asked JOIN records USING (choice)
)
SELECT *, (row_number() OVER in_order)::INT AS record_no FROM answers
WINDOW in_order AS (
    PARTITION BY request_id ORDER BY revenue DESC, customer_segment NULLS FIRST
)
