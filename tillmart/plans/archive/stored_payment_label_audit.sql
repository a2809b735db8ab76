WITH labels AS (
    SELECT record ->> 'Payment_Method' AS payment_method, count(*) AS record_count, count(DISTINCT run_id) AS run_count
    FROM (
        SELECT run_id, unnest(json_extract(content, '$[*]')) AS record
        FROM ${last_written_files}
        WHERE file_name = 'payment_methods.json' AND json_type(content) = 'ARRAY'
    )
    GROUP BY ALL
)
SELECT
    payment_method,
    ${mart_payment_label} AS normal_label,
    coalesce(payment_method = normal_label, false) AS is_normal,
    record_count,
    run_count
FROM labels
