SELECT
    age_group, customer_gender,
    count(DISTINCT customer_id) AS customer_count,
    ${revenue} AS revenue,
    ${mean_rating} AS avg_rating
FROM ${report_lines}
GROUP BY ALL
ORDER BY age_group, customer_gender
