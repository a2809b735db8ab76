WITH by_column AS (
    SELECT line_of, column_name, sum(copies) AS row_count, count(*) AS version_count,
        count(DISTINCT [cell]) > 1 AS differs
    FROM ${line_cells}
    GROUP BY ALL
)
SELECT
    line_of AS transaction_id,
    row_count::BIGINT AS row_count,
    version_count,
    coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (differs), '') AS differing_columns
FROM by_column
JOIN ${line_columns} USING (column_name)
WHERE row_count > 1
GROUP BY ALL
