SELECT
    count(*) AS row_count,
    (SELECT count(*)::INT FROM ${line_columns}) AS column_count,
    (SELECT count(*) FROM ${distinct_lines}) AS distinct_rows,
    count(*) - (SELECT count(*) FROM ${distinct_lines}) AS duplicate_count
FROM transaction_lines
