WITH months AS (SELECT make_date(order_year, month(order_date), 1) AS first_day FROM transaction_lines),
periods AS (
    SELECT
        *,
        coalesce((start_month || '-01')::DATE, (SELECT min(first_day) FROM months)) AS starts,
        coalesce((end_month || '-01')::DATE, (SELECT max(first_day) FROM months)) AS ends
    FROM ${accepted_requests}
    WHERE dataset = 'kpis'
),
asked AS (
    SELECT
        request_id, choice, category, channel,
        strftime(starts - to_months(n), '%Y-%m') AS start_month,
        strftime(starts - to_months(1), '%Y-%m') AS end_month
    FROM (SELECT *, datediff('month', starts, ends)::INT + 1 AS n FROM periods) sized
    WHERE coalesce(sized.start_month, sized.end_month) IS NOT NULL
        AND n >= 1
        AND starts - to_months(n) >= (SELECT min(first_day) FROM months)
)
SELECT
    request_id, start_month AS previous_start, end_month AS previous_end,
    total_revenue, total_profit, total_orders, total_customers
FROM (SELECT request_id FROM periods)
LEFT JOIN ${chosen_headlines} USING (request_id)
