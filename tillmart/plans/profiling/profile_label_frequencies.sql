SELECT
    column_name,
    cell AS raw_label,
    sum(copies)::BIGINT AS row_count,
    count(*) AS line_count,
    (row_number() OVER (PARTITION BY column_name ORDER BY sum(copies) DESC, cell NULLS FIRST))::INT AS frequency_rank
FROM ${line_cells}
WHERE column_name IN ('customer_gender', 'payment_method', 'region', 'city', 'product_category', 'order_status')
GROUP BY column_name, cell
