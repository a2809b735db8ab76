SELECT
    trunc(median(customer_age))::INT AS customer_age,
    trunc(median(delivery_days))::INT AS delivery_days,
    median(customer_rating) FILTER (NOT isnan(customer_rating)) AS customer_rating,
    trunc(median(inventory_level))::INT AS inventory_level
FROM ${distinct_lines}
