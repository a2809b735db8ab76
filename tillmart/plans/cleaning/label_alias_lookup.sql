WITH aliases AS (
    SELECT column_name, lower(trim(raw_label, ' ')) AS spelling, arg_max(clean_label, alias_id) AS clean_label
    FROM label_aliases
    WHERE raw_label IS NOT NULL AND clean_label IS NOT NULL
    GROUP BY ALL
)
SELECT
    transaction_id,
    coalesce(a.clean_label, order_status) AS order_status,
    coalesce(b.clean_label, customer_gender) AS customer_gender,
    coalesce(c.clean_label, region) AS region,
    coalesce(d.clean_label, sales_channel) AS sales_channel,
    coalesce(e.clean_label, shipping_method) AS shipping_method
FROM ${distinct_lines}
LEFT JOIN aliases a ON a.column_name = 'order_status' AND a.spelling = lower(trim(order_status, ' '))
LEFT JOIN aliases b ON b.column_name = 'customer_gender' AND b.spelling = lower(trim(customer_gender, ' '))
LEFT JOIN aliases c ON c.column_name = 'region' AND c.spelling = lower(trim(region, ' '))
LEFT JOIN aliases d ON d.column_name = 'sales_channel' AND d.spelling = lower(trim(sales_channel, ' '))
LEFT JOIN aliases e ON e.column_name = 'shipping_method' AND e.spelling = lower(trim(shipping_method, ' '))
