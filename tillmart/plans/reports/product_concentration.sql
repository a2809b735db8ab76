SELECT
    product_id,
    cents / 100 AS revenue,
    row_number() OVER best AS revenue_rank,
    coalesce(100 * cents / nullif(sum(cents) OVER (), 0), 0) AS share_pct,
    coalesce(100 * sum(cents) OVER best / nullif(sum(cents) OVER (), 0), 0) AS cumulative_pct
FROM (SELECT product_id, coalesce(sum(sales_cents), 0) AS cents FROM ${report_lines} GROUP BY product_id)
WINDOW best AS (ORDER BY cents DESC, product_id)
