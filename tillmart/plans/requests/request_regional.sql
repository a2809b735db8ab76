WITH asked AS (FROM ${accepted_requests} WHERE dataset = 'regional'),
records AS (
    SELECT
        choice, country, region,
        ${revenue} AS revenue,
        ${profit} AS profit,
        count(DISTINCT order_id) AS orders_count,
        count(DISTINCT customer_id) AS customers_count,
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
    PARTITION BY request_id ORDER BY country NULLS FIRST, revenue DESC, region NULLS FIRST
)
