WITH rated AS (
    SELECT
        product_category, product_id, is_returned, return_reason, sales_amount,
        100 * avg(is_returned) OVER (PARTITION BY product_category) AS category_pct,
        sum(is_returned) OVER (PARTITION BY product_category, product_id, return_reason) AS reason_count
    FROM ${report_lines}
)
SELECT
    product_category, product_id,
    count(*) AS line_count,
    sum(is_returned)::BIGINT AS return_count,
    100 * return_count / line_count AS return_rate_pct,
    any_value(category_pct) AS category_rate_pct,
    100 * (return_count + 1.96 ** 2 / 2 - 1.96 * sqrt(return_count * (1 - return_count / line_count) + 1.96 ** 2 / 4))
        / (line_count + 1.96 ** 2) AS rate_low_pct,
    line_count >= 30 AND rate_low_pct > category_rate_pct AS is_flagged,
    coalesce(sum(sales_amount) FILTER (is_returned = 1), 0)::DOUBLE AS returned_value,
    first(return_reason ORDER BY reason_count DESC, return_reason) AS top_reason
FROM rated
GROUP BY product_category, product_id
HAVING return_count > 0
