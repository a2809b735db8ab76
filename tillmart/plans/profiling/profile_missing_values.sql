SELECT
    column_name, column_no, data_type,
    coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS raw_nulls,
    coalesce(100 * (count(copies) - count(cell)) / nullif(count(copies), 0), 0) AS null_pct,
    CASE
        WHEN column_name IN (
            'customer_name', 'customer_gender', 'return_reason', 'promotion_code', 'payment_method', 'product_name'
        ) THEN 0
        WHEN column_name IN ('customer_age', 'delivery_days', 'customer_rating', 'inventory_level')
            AND bool_or(cell != 'nan') THEN 0
        ELSE null_pct
    END AS filled_null_pct
FROM ${line_columns}
LEFT JOIN ${line_cells} USING (column_name)
GROUP BY column_name, column_no, data_type
