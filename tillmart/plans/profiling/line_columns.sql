-- The columns of the raw lines.
SELECT
    column_name,
    (row_number() OVER ())::INT AS column_no,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type
FROM (DESCRIBE transaction_lines)
