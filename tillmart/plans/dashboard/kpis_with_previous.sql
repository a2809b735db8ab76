WITH everything AS ${report_lines},
selected AS (FROM everything WHERE product_category = 'Cycling' AND year_month BETWEEN '2025-07' AND '2025-12'),
earlier AS (FROM everything WHERE product_category = 'Cycling' AND year_month BETWEEN '2025-01' AND '2025-06')
SELECT *, (
    SELECT struct_pack(total_revenue, total_profit, total_orders, total_customers, "range" := ['2025-01', '2025-06'])
    FROM ${mart_kpis over earlier}
    WHERE (SELECT min(year_month) FROM everything) <= '2025-01'
) AS previous
FROM ${mart_kpis over selected}
