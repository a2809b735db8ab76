SELECT
    transaction_id, customer_name, customer_gender, return_reason, promotion_code, payment_method, product_name,
    customer_age, delivery_days, customer_rating, inventory_level
FROM ${filled_lines}
