WITH slices (chart, label, slice_value) AS (
    SELECT 'channels', sales_channel, revenue FROM ${mart_channels}
    UNION ALL
    SELECT 'payments', payment_method, transaction_count FROM ${mart_payments}
    UNION ALL
    SELECT 'return_reasons', return_reason, return_count FROM ${mart_return_reasons}
),
in_hundredths AS (SELECT *, round(100 * slice_value)::BIGINT AS part FROM slices)
SELECT
    chart,
    label,
    slice_value,
    coalesce(round(10000 * part / nullif(sum(part) OVER (PARTITION BY chart), 0)) / 100, 0) AS share_pct
FROM in_hundredths
