WITH outcomes AS (
    SELECT
        unnest(['year', 'profit', 'amount', 'quantity', 'rating', 'time', 'return_flag', 'return_reason'])
            AS check_name,
        unnest([
            order_year != year(order_date),
            profit != sales_amount - cost_amount,
            abs(
                100 * sales_amount
                - unit_price::DECIMAL(20, 2) * quantity
                * (100 - if(isnan(discount_percentage), NULL, discount_percentage)::DECIMAL(12, 6))
            ) > 1,
            quantity <= 0,
            if(isnan(customer_rating), NULL, customer_rating) NOT BETWEEN 1 AND 5,
            NOT regexp_full_match(order_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
            return_flag NOT IN ('Yes', 'No'),
            if(return_reason IS NULL, NULL, return_flag != 'Yes')
        ]) AS fails
    FROM ${distinct_lines}
)
SELECT check_name, count(fails) AS tested_lines, count(*) FILTER (fails) AS failed_lines
FROM unnest(['year', 'profit', 'amount', 'quantity', 'rating', 'time', 'return_flag', 'return_reason'])
    checks (check_name)
LEFT JOIN outcomes USING (check_name)
GROUP BY check_name
