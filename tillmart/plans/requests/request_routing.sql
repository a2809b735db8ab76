WITH cleaned AS (
    SELECT
        request_id,
        dataset,
        nullif(start_month, '') AS start_month,
        nullif(end_month, '') AS end_month,
        nullif(regexp_replace(category, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS category,
        nullif(regexp_replace(channel, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS channel
    FROM dashboard_requests
)
SELECT *, CASE
    WHEN coalesce(dataset, '') NOT IN (
        'kpis', 'monthly', 'categories', 'subcategories', 'regional', 'channels', 'segments', 'demographics',
        'payments', 'products', 'fulfillment'
    ) THEN 'unknown_dataset'
    WHEN NOT regexp_full_match(start_month, '\d{4}-(0[1-9]|1[0-2])') THEN 'bad_start'
    WHEN NOT regexp_full_match(end_month, '\d{4}-(0[1-9]|1[0-2])') THEN 'bad_end'
    WHEN start_month > end_month THEN 'start_after_end'
    WHEN coalesce(start_month, end_month, category, channel) IS NULL THEN 'stored'
    ELSE 'recompute'
END AS outcome
FROM cleaned
