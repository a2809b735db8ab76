SELECT
    column_name,
    column_no::INT AS column_no,
    count(text) AS filled_count,
    count(*) FILTER (fits_int) AS int_count,
    count(*) FILTER (fits_bigint) AS bigint_count,
    count(*) FILTER (fits_double) AS double_count,
    count(*) FILTER (fits_date) AS date_count,
    CASE filled_count
        WHEN 0 THEN 'string'
        WHEN int_count THEN 'int'
        WHEN bigint_count THEN 'bigint'
        WHEN double_count THEN 'double'
        WHEN date_count THEN 'date'
        ELSE 'string'
    END AS inferred_type
FROM ${line_columns}
LEFT JOIN ${csv_field_fits} USING (column_no)
GROUP BY column_name, column_no
