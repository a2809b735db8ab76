WITH aged AS (SELECT *, dense_rank() OVER (ORDER BY order_year DESC, order_month DESC) AS age FROM ${report_lines})
SELECT
    preset,
    min(year_month) AS start_month,
    max(year_month) AS end_month,
    max(age)::INT AS month_count,
    max(age) = (SELECT max(age) FROM aged) AS is_full_range,
    ${revenue} AS revenue,
    ${profit} AS profit,
    count(DISTINCT order_id) AS orders_count,
    count(DISTINCT customer_id) AS customers_count
FROM (VALUES ('3', 3), ('6', 6), ('12', 12), ('all', NULL)) presets (preset, months)
JOIN aged ON months IS NULL OR age <= months
GROUP BY preset
