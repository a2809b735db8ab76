SELECT
    c.file_name,
    count(*) - count(a.line_id) - count(r.line_id) AS skipped_lines,
    count(a.line_id) AS accepted_lines,
    count(r.line_id) AS rejected_lines,
    coalesce(sum(sales_amount), 0)::DOUBLE AS revenue,
    min(order_date) AS first_date,
    max(order_date) AS last_date
FROM transaction_csv c
LEFT JOIN ${csv_typed_load} a ON a.line_id = c.line_id
LEFT JOIN ${csv_rejected_lines} r ON r.line_id = c.line_id
GROUP BY c.file_name
