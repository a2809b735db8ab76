SELECT customer_id, customer_order_sequence, transaction_id, order_date, order_time, is_first_purchase
FROM ${clean_table_rebuild}
