WITH series AS (
    SELECT
        run_id,
        json_extract(content, '$[*]') AS records,
        unnest(['revenue', 'profit', 'orders_count', 'customers_count']) AS metric
    FROM ${last_written_files}
    WHERE file_name = 'monthly_sales_trend.json' AND json_type(content) = 'ARRAY' AND json_array_length(content) >= 2
)
SELECT
    run_id,
    metric,
    records[1] ->> 'Year_Month' AS first_month,
    records[-1] ->> 'Year_Month' AS last_month,
    list_transform(records, lambda record: coalesce(try_cast(record ->> metric AS DOUBLE), 0)) AS points
FROM series
WHERE metric != 'customers_count' OR list_filter(records, lambda record: (record ->> metric) IS NULL) = []
