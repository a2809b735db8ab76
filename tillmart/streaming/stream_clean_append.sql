WITH history AS ${distinct_lines},
filled AS (
    SELECT * REPLACE (
        coalesce(customer_gender, 'Unspecified') AS customer_gender,
        coalesce(payment_method, 'Other') AS payment_method,
        coalesce(if(isnan(customer_rating), NULL, customer_rating),
            (SELECT median(if(isnan(customer_rating), NULL, customer_rating)) FROM history))
            AS customer_rating,
        coalesce(delivery_days, (SELECT trunc(median(delivery_days))::INT FROM history)) AS delivery_days
    )
    FROM ${distinct_sales}
)
SELECT
    transaction_id, order_date, customer_gender, region, product_category, payment_method, sales_amount,
    customer_rating, delivery_days, profit_margin_pct, day_part, delivery_speed_category
FROM ${featured_lines}
