-- The rows of "filled" with standard labels and all features. Ratios divide whole cents, so halves are exact.
SELECT
    *,
    round(10000 * (profit * 100)::BIGINT / nullif((sales_amount * 100)::BIGINT, 0)) / 100 AS profit_margin_pct,
    CASE WHEN quantity > 0 THEN round((cost_amount * 100)::BIGINT / quantity) / 100 END AS unit_cost,
    (unit_price::DECIMAL(24, 2) * quantity - sales_amount)::DOUBLE AS discount_amount,
    coalesce(if(isnan(discount_percentage), NULL, discount_percentage) > 0, false)::INT AS has_discount,
    coalesce(profit > 0, false)::INT AS is_profitable,
    month(order_date)::INT AS order_month,
    quarter(order_date)::INT AS order_quarter,
    dayname(order_date) AS day_name,
    (isodow(order_date) >= 6)::INT AS is_weekend,
    CASE WHEN regexp_full_match(order_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN order_time[:2]::INT END
        AS order_hour,
    CASE
        WHEN order_hour BETWEEN 6 AND 11 THEN 'Morning'
        WHEN order_hour BETWEEN 12 AND 16 THEN 'Afternoon'
        WHEN order_hour BETWEEN 17 AND 21 THEN 'Evening'
        ELSE 'Night'
    END AS day_part,
    CASE
        WHEN customer_age < 25 THEN '<25'
        WHEN customer_age < 35 THEN '25-34'
        WHEN customer_age < 50 THEN '35-49'
        WHEN customer_age >= 50 THEN '50+'
        ELSE 'Unknown'
    END AS age_group,
    (row_number() OVER purchases)::INT AS customer_order_sequence,
    (row_number() OVER purchases = 1)::INT AS is_first_purchase,
    coalesce(return_flag = 'Yes', false)::INT AS is_returned,
    CASE
        WHEN delivery_days <= 1 THEN 'Next Day / Express'
        WHEN delivery_days <= 4 THEN 'Standard'
        WHEN delivery_days >= 5 THEN 'Delayed'
        ELSE 'Unknown'
    END AS delivery_speed_category,
    CASE WHEN inventory_level < 30 THEN 'Low Stock' ELSE 'Adequate' END AS stock_status,
    (customer_rating IS NOT NULL)::INT AS is_rated,
    CASE
        WHEN customer_rating >= 4 THEN 'Positive'
        WHEN customer_rating = 3 THEN 'Neutral'
        WHEN customer_rating <= 2 THEN 'Negative'
        ELSE 'No Review'
    END AS rating_class
FROM ${labelled_lines}
WINDOW purchases AS (PARTITION BY customer_id ORDER BY order_date, order_time NULLS FIRST, transaction_id)
