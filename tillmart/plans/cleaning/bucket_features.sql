SELECT transaction_id, age_group, is_returned, delivery_speed_category, stock_status, is_rated, rating_class
FROM ${clean_table_rebuild}
