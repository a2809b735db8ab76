-- Every figure of the marts in long form. The marts read "selected", except that the categories read
-- "any_category" and the channels "any_channel".
WITH records (mart, record_no, keys, record) AS (
    SELECT 'kpis', 1, []::VARCHAR[], to_json(r) FROM ${mart_kpis over selected} r
    UNION ALL
    SELECT 'monthly', row_number() OVER (ORDER BY order_year, order_month),
        ['order_year', 'order_month', 'year_month'], to_json(r)
    FROM ${mart_monthly over selected} r
    UNION ALL
    SELECT 'categories', row_number() OVER (ORDER BY revenue DESC, product_category NULLS FIRST),
        ['product_category'], to_json(r)
    FROM ${mart_categories over any_category} r
    UNION ALL
    SELECT 'subcategories',
        row_number() OVER (ORDER BY product_category NULLS FIRST, revenue DESC, product_subcategory NULLS FIRST),
        ['product_category', 'product_subcategory'], to_json(r)
    FROM ${mart_subcategories over selected} r
    UNION ALL
    SELECT 'regional', row_number() OVER (ORDER BY country NULLS FIRST, revenue DESC, region NULLS FIRST),
        ['country', 'region'], to_json(r)
    FROM ${mart_regional over selected} r
    UNION ALL
    SELECT 'channels', row_number() OVER (ORDER BY revenue DESC, sales_channel NULLS FIRST),
        ['sales_channel'], to_json(r)
    FROM ${mart_channels over any_channel} r
    UNION ALL
    SELECT 'segments', row_number() OVER (ORDER BY revenue DESC, customer_segment NULLS FIRST),
        ['customer_segment'], to_json(r)
    FROM ${mart_segments over selected} r
    UNION ALL
    SELECT 'demographics', row_number() OVER (ORDER BY age_group, customer_gender),
        ['age_group', 'customer_gender'], to_json(r)
    FROM ${mart_demographics over selected} r
    UNION ALL
    SELECT 'payments', row_number() OVER (ORDER BY revenue DESC, payment_method), ['payment_method'], to_json(r)
    FROM ${mart_payments over selected} r
    UNION ALL
    SELECT 'top_products',
        row_number() OVER (ORDER BY revenue DESC, product_id, product_name, product_category NULLS FIRST),
        ['product_id', 'product_name', 'product_category'], to_json(r)
    FROM ${mart_top_products over selected} r
    UNION ALL
    SELECT 'return_reasons', row_number() OVER (ORDER BY return_count DESC, return_reason),
        ['return_reason'], to_json(r)
    FROM ${mart_return_reasons over selected} r
    UNION ALL
    SELECT 'delivery_speed', row_number() OVER (ORDER BY delivery_speed_category),
        ['delivery_speed_category'], to_json(r)
    FROM ${mart_delivery_speed over selected} r
    UNION ALL
    SELECT 'shipping_methods', row_number() OVER (ORDER BY shipping_method NULLS FIRST), ['shipping_method'], to_json(r)
    FROM ${mart_shipping_methods over selected} r
),
fields AS (SELECT *, unnest(json_keys(record)) AS measure FROM records)
SELECT
    mart,
    record_no::INT AS record_no,
    record ->> keys[1] AS key_1,
    record ->> keys[2] AS key_2,
    record ->> keys[3] AS key_3,
    measure,
    (record ->> measure)::DOUBLE AS measure_value
FROM fields
WHERE NOT list_contains(keys, measure)
