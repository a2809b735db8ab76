WITH sold AS ${report_lines}
SELECT
    CASE grouping(country, region) WHEN 0 THEN 'region' WHEN 1 THEN 'country' ELSE 'total' END AS rollup_level,
    country, region,
    ${revenue} AS revenue,
    ${profit} AS profit,
    count(DISTINCT order_id) AS orders_count,
    count(DISTINCT customer_id) AS customers_count,
    coalesce(round(10000 * sum(sales_cents) / (SELECT nullif(sum(sales_cents), 0) FROM sold)) / 100, 0) AS share_pct
FROM sold
GROUP BY ROLLUP (country, region)
HAVING count(*) > 0
