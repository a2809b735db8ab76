WITH sold AS ${distinct_lines},
last_reports AS (
    SELECT store_id, product_id, inventory_level, order_date AS seen_on
    FROM sold
    WHERE store_id IS NOT NULL AND inventory_level IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY store_id, product_id
        ORDER BY order_date DESC, order_time DESC NULLS LAST, transaction_id DESC, inventory_level
    )
)
SELECT r.*, coalesce(sum(quantity), 0)::BIGINT AS recent_units
FROM last_reports r
JOIN sold USING (store_id, product_id)
WHERE r.inventory_level < 30 AND order_date BETWEEN seen_on - 89 AND seen_on
GROUP BY ALL
