WITH in_period AS (FROM ${report_lines} WHERE year_month BETWEEN '2025-01' AND '2025-12'),
any_category AS (FROM in_period WHERE sales_channel = 'Web Shop'),
any_channel AS (FROM in_period WHERE product_category = 'Kitchenware'),
selected AS (FROM any_channel WHERE sales_channel = 'Web Shop')
SELECT * FROM ${dashboard_figures}
