WITH coded AS (
    SELECT
        * REPLACE (coalesce(upper(trim(promotion_code, ' ')), 'No Promotion Code') AS promotion_code),
        (sales_amount * 100)::BIGINT AS sales_cents,
        (profit * 100)::BIGINT AS profit_cents
    FROM ${distinct_lines}
)
SELECT
    order_year, promotion_code,
    count(*) AS line_count,
    count(DISTINCT order_id) AS orders_count,
    ${revenue} AS revenue,
    ${profit} AS profit,
    coalesce(sum(unit_price::DECIMAL(24, 2) * quantity - sales_amount), 0)::DOUBLE AS discount_amount,
    ${profit_margin} AS profit_margin_pct,
    ${order_value} AS aov,
    round(10000 * count(*) FILTER (return_flag = 'Yes') / count(*)) / 100 AS return_rate_pct
FROM coded
GROUP BY ALL
