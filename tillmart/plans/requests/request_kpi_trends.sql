WITH series AS (
    WITH asked AS (FROM ${accepted_requests} WHERE dataset = 'kpis'),
    months AS (
        SELECT choice, year_month,
            [${revenue}, ${profit}, count(DISTINCT order_id), count(DISTINCT customer_id)] AS figures
        FROM ${chosen_lines}
        GROUP BY ALL
    )
    SELECT request_id, newest_first
    FROM asked
    JOIN (SELECT choice, list(figures ORDER BY year_month DESC) AS newest_first FROM months GROUP BY choice)
        USING (choice)
    WHERE len(newest_first) >= 2
),
compared AS (
    SELECT
        request_id,
        unnest(['revenue', 'profit', 'orders', 'customers']) AS metric,
        if(previous_start IS NULL, 'last_month', 'previous_period') AS basis,
        unnest(if(
            previous_start IS NULL, newest_first[1],
            [k.total_revenue, k.total_profit, k.total_orders, k.total_customers]
        )) AS current_value,
        unnest(if(
            previous_start IS NULL, newest_first[2],
            [p.total_revenue, p.total_profit, p.total_orders, p.total_customers]
        )) AS previous_value
    FROM ${request_kpis} k
    JOIN ${request_previous_period} p USING (request_id)
    LEFT JOIN series USING (request_id)
)
SELECT * FROM ${trend_arrows}
