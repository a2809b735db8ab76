WITH known AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS cohort
    FROM ${report_lines}
    WHERE customer_id IS NOT NULL
)
SELECT
    strftime(cohort, '%Y-%m') AS cohort_month,
    datediff('month', cohort, order_date)::INT AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    round(10000 * active_customers / cohort_size) / 100 AS retention_pct,
    ${revenue} AS revenue
FROM known
JOIN (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM known GROUP BY cohort) USING (cohort)
GROUP BY cohort_month, months_since, cohort_size
