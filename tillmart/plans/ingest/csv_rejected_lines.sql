WITH faults AS (
    SELECT
        line_id,
        arg_min(column_name, column_no) FILTER (text IS NOT NULL AND NOT CASE data_type
            WHEN 'int' THEN fits_int
            WHEN 'double' THEN fits_double
            WHEN 'decimal(12,2)' THEN fits_money
            WHEN 'date' THEN fits_date
        END) AS unfit,
        arg_min(column_name, column_no) FILTER (
            text IS NULL AND column_name IN ('transaction_id', 'order_id', 'order_date', 'order_year', 'product_id')
        ) AS absent
    FROM ${csv_field_fits}
    JOIN ${line_columns} USING (column_no)
    GROUP BY line_id
)
SELECT
    line_id, file_name, line_no,
    CASE
        WHEN fields IS NULL THEN 'bad_shape'
        WHEN unfit IS NOT NULL THEN 'bad_value'
        WHEN absent IS NOT NULL THEN 'missing_key'
    END AS reason,
    coalesce(unfit, absent) AS bad_column,
    line_text
FROM ${csv_split_lines}
LEFT JOIN faults USING (line_id)
WHERE reason IS NOT NULL
