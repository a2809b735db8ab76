-- The clean table as reports see it, with amounts also in whole cents so that ratios round exactly.
SELECT
    * REPLACE (${mart_payment_label} AS payment_method),
    printf('%d-%02d', order_year, order_month) AS year_month,
    (sales_amount * 100)::BIGINT AS sales_cents,
    (profit * 100)::BIGINT AS profit_cents
FROM ${clean_table_rebuild}
