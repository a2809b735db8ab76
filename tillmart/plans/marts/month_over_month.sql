WITH figures AS (
    SELECT
        order_year, order_month, year_month,
        unnest(['revenue', 'profit', 'orders', 'customers']) AS metric,
        unnest([revenue, profit, orders_count, customers_count]) AS current_value
    FROM ${mart_monthly}
),
compared AS (
    SELECT
        year_month, metric, current_value,
        lag(current_value) OVER in_time AS previous_value,
        lead(year_month) OVER in_time IS NULL AS is_latest
    FROM figures
    WINDOW in_time AS (PARTITION BY metric ORDER BY order_year, order_month)
)
SELECT * EXCLUDE (is_latest), is_latest FROM ${trend_arrows}
