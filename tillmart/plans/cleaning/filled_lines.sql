-- The distinct lines with placeholders and medians in their gaps.
WITH lines AS (
    SELECT * REPLACE (if(isnan(customer_rating), NULL, customer_rating) AS customer_rating) FROM ${distinct_lines}
)
SELECT * REPLACE (
    coalesce(customer_name, 'Unknown') AS customer_name,
    coalesce(customer_gender, 'Unspecified') AS customer_gender,
    coalesce(return_reason, 'Not Stated') AS return_reason,
    coalesce(promotion_code, 'No Promotion Code') AS promotion_code,
    coalesce(payment_method, 'Other') AS payment_method,
    coalesce(product_name, 'Unlabeled Item') AS product_name,
    coalesce(customer_age, (SELECT trunc(median(customer_age))::INT FROM lines)) AS customer_age,
    coalesce(delivery_days, (SELECT trunc(median(delivery_days))::INT FROM lines)) AS delivery_days,
    coalesce(customer_rating, (SELECT median(customer_rating) FROM lines)) AS customer_rating,
    coalesce(inventory_level, (SELECT trunc(median(inventory_level))::INT FROM lines)) AS inventory_level
)
FROM lines
