WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS one, unnest([product_b, product_a]) AS other
    FROM ${basket_pairs}
    WHERE 100 * orders_together >= 5 * greatest(orders_a, orders_b)
),
reached (product_id, member) AS (
    SELECT product_id, product_id FROM transaction_lines
    UNION
    SELECT product_id, other FROM reached JOIN links ON one = member
)
SELECT product_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY product_id
