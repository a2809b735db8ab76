SELECT
    order_year, order_quarter,
    count(*) AS line_count,
    ${revenue} AS revenue,
    ${profit} AS profit,
    ${profit_margin} AS profit_margin_pct,
    coalesce(round(10000 * sum(sales_cents) / nullif(sum(sum(sales_cents)) OVER (PARTITION BY order_year), 0)) / 100, 0)
        AS share_of_year_pct
FROM ${report_lines}
GROUP BY order_year, order_quarter
