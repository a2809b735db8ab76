WITH asked AS (FROM ${accepted_requests} WHERE dataset = 'products'),
products AS (
    SELECT
        choice, product_id, product_name, product_category,
        ${revenue} AS revenue,
        ${profit} AS profit,
        coalesce(sum(quantity), 0)::BIGINT AS units_sold
    FROM ${chosen_lines}
    GROUP BY ALL
),
leaders AS (
    SELECT (row_number() OVER best)::INT AS revenue_rank, *
    FROM products
    WINDOW best AS (PARTITION BY choice ORDER BY revenue DESC, product_id, product_name, product_category NULLS FIRST)
    QUALIFY revenue_rank <= 10
)
SELECT request_id, leaders.* EXCLUDE (choice) FROM asked JOIN leaders USING (choice)
