SELECT transaction_id, customer_gender, region, city, product_category, order_status, payment_method
FROM ${clean_table_rebuild}
