WITH asked AS (FROM ${accepted_requests} WHERE dataset = 'monthly'),
records AS (
    SELECT
        choice, order_year, order_month, year_month,
        ${revenue} AS revenue,
        ${profit} AS profit,
        count(DISTINCT order_id) AS orders_count,
        count(DISTINCT customer_id) AS customers_count,
        coalesce(sum(quantity), 0)::BIGINT AS units_sold,
        ${mean_rating} AS avg_rating,
        ${profit_margin} AS profit_margin_pct
    FROM ${chosen_lines}
    GROUP BY ALL
),
answers AS (
    SELECT request_id, records.* EXCLUDE (choice) FROM asked JOIN records USING (choice)
)
SELECT *, (row_number() OVER in_order)::INT AS record_no FROM answers
WINDOW in_order AS (
    PARTITION BY request_id ORDER BY order_year, order_month
)
