-- Every value of every distinct line as text, with the line's transaction and its number of copies.
SELECT *
FROM (
    SELECT transaction_id AS line_of, copies, COLUMNS(* EXCLUDE (copies))::VARCHAR
    FROM (SELECT *, count(*) AS copies FROM transaction_lines GROUP BY ALL)
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_of, copies))))
