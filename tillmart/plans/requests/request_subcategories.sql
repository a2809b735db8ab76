WITH asked AS (FROM ${accepted_requests} WHERE dataset = 'subcategories'),
records AS (
    SELECT
        choice, product_category, product_subcategory,
        ${revenue} AS revenue,
        ${profit} AS profit,
        coalesce(sum(quantity), 0)::BIGINT AS units_sold,
        round(sum((unit_price * 100)::BIGINT) / count(unit_price)) / 100 AS avg_unit_price,
        ${profit_margin} AS profit_margin_pct
    FROM ${chosen_lines}
    GROUP BY ALL
),
answers AS (
    SELECT request_id, records.* EXCLUDE (choice) FROM asked JOIN records USING (choice)
)
SELECT *, (row_number() OVER in_order)::INT AS record_no FROM answers
WINDOW in_order AS (
    PARTITION BY request_id ORDER BY product_category NULLS FIRST, revenue DESC, product_subcategory NULLS FIRST
)
