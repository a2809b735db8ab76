WITH asked AS (FROM ${accepted_requests} WHERE dataset = 'fulfillment'),
sent AS (
    SELECT choice, is_returned, return_reason, delivery_speed_category, shipping_method, delivery_days, sales_cents
    FROM ${chosen_lines}
),
records (choice, chart, label, count, avg_days, revenue) AS (
    SELECT choice, 'return_reasons', return_reason, count(*), NULL, ${revenue}
    FROM sent WHERE is_returned = 1 GROUP BY ALL
    UNION ALL
    SELECT choice, 'delivery_speed', delivery_speed_category, count(*), ${mean_delivery_days}, NULL
    FROM sent GROUP BY ALL
    UNION ALL
    SELECT choice, 'shipping_methods', shipping_method, count(*), ${mean_delivery_days}, ${revenue}
    FROM sent GROUP BY ALL
),
answers AS (
    SELECT request_id, records.* EXCLUDE (choice) FROM asked JOIN records USING (choice)
)
SELECT *, (row_number() OVER in_order)::INT AS record_no FROM answers
WINDOW in_order AS (
    PARTITION BY request_id, chart ORDER BY if(chart = 'return_reasons', count, 0) DESC, label NULLS FIRST
)
