WITH expected AS (
    SELECT run_id, unnest([
        'kpis_summary', 'monthly_sales_trend', 'category_performance', 'subcategory_performance',
        'regional_performance', 'sales_channel_distribution', 'customer_segments', 'customer_demographics',
        'payment_methods', 'top_10_products', 'fulfillment_and_returns'
    ]) || '.json' AS file_name
    FROM (SELECT DISTINCT run_id FROM stored_exports)
)
SELECT
    run_id,
    file_name,
    CASE
        WHEN file_id IS NULL THEN 'not_found'
        WHEN json_type(content) IN ('ARRAY', 'OBJECT') THEN 'ok'
        ELSE 'invalid_json'
    END AS status,
    file_id,
    CASE
        WHEN status != 'ok' THEN NULL
        WHEN json_type(content) = 'ARRAY' THEN json_array_length(content)
        WHEN file_name != 'fulfillment_and_returns.json' THEN 1
        ELSE coalesce(list_sum(json_array_length(content, ['return_reasons', 'delivery_speed', 'shipping_methods'])), 0)
    END::INT AS record_count
FROM expected
LEFT JOIN ${last_written_files} USING (run_id, file_name)
