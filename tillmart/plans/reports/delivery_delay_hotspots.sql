WITH rated AS (
    SELECT
        *,
        coalesce(delivery_days >= 5, false)::INT AS is_delayed,
        avg(is_delayed) OVER (PARTITION BY shipping_method, order_year, month(order_date)) AS usual_share,
        return_flag = 'Yes' AND return_reason = 'Late Delivery' AS is_late_return
    FROM ${filled_lines}
)
SELECT
    shipping_method, store_id,
    count(*) AS line_count,
    sum(is_delayed)::BIGINT AS delayed_count,
    sum(usual_share) AS expected_delayed,
    delayed_count / nullif(expected_delayed, 0) AS delay_ratio,
    list(delivery_days ORDER BY delivery_days NULLS LAST)[(9 * count(delivery_days) + 9) // 10] AS p90_days,
    count(*) FILTER (is_late_return) AS late_return_count,
    coalesce(sum(sales_amount) FILTER (is_late_return), 0)::DOUBLE AS late_returned_value
FROM rated
GROUP BY shipping_method, store_id
