WITH windowed AS (
    SELECT
        DATE '1970-01-01' + (floor(epoch_us(sent_at) / 86400000000) - unnest(range(7)))::INT AS window_start,
        (sales_amount * 100)::BIGINT AS sales_cents,
        (profit * 100)::BIGINT AS profit_cents,
        if(isnan(discount_percentage), NULL, discount_percentage) > 0 AS is_discounted
    FROM (SELECT DISTINCT ON (feed_id) * FROM transaction_feed WHERE change_kind = 'new')
)
SELECT
    window_start,
    count(*) AS line_count,
    ${revenue} AS revenue,
    ${profit} AS profit,
    ${profit_margin} AS profit_margin_pct,
    round(10000 * count(*) FILTER (is_discounted) / count(*)) / 100 AS discount_frequency_pct,
    profit_margin_pct <= 19 AS margin_alert,
    discount_frequency_pct >= 50 AS discount_alert
FROM windowed
GROUP BY window_start
