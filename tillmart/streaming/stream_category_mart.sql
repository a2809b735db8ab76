WITH current_lines AS (
    SELECT *, product_category AS label,
        (sales_amount * 100)::BIGINT AS sales_cents, (profit * 100)::BIGINT AS profit_cents
    FROM ${newest_messages}
    WHERE change_kind != 'void'
)
SELECT
    ${title_case} AS product_category,
    count(*) AS line_count,
    ${revenue} AS revenue,
    ${profit} AS profit,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    round(10000 * count(*) FILTER (return_flag = 'Yes') / count(*)) / 100 AS return_rate_pct,
    ${profit_margin} AS profit_margin_pct
FROM current_lines
GROUP BY 1
