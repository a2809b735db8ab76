WITH asked AS (FROM ${accepted_requests} WHERE dataset = 'demographics'),
records AS (
    SELECT
        choice, age_group, customer_gender,
        count(DISTINCT customer_id) AS customer_count,
        ${revenue} AS revenue,
        ${mean_rating} AS avg_rating
    FROM ${chosen_lines}
    GROUP BY ALL
),
answers AS (
    SELECT request_id, records.* EXCLUDE (choice) FROM asked JOIN records USING (choice)
)
SELECT *, (row_number() OVER in_order)::INT AS record_no FROM answers
WINDOW in_order AS (
    PARTITION BY request_id ORDER BY age_group, customer_gender
)
