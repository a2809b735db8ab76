SELECT
    delivery_speed_category,
    count(*) AS line_count,
    round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS share_pct,
    sum(is_returned)::BIGINT AS return_count,
    round(10000 * sum(is_returned) / count(*)) / 100 AS return_rate_pct,
    count(*) FILTER (is_returned = 1 AND return_reason = 'Late Delivery') AS late_return_count,
    coalesce(sum(sales_cents) FILTER (is_returned = 1 AND return_reason = 'Late Delivery'), 0) / 100
        AS late_returned_value
FROM ${report_lines}
GROUP BY delivery_speed_category
