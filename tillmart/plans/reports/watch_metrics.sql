WITH periods AS (
    SELECT
        coalesce(year_month, 'all') AS period_name,
        ${headline_record} AS record,
        round(10000 * sum(sales_cents) FILTER (sales_channel = 'B2B Portal') / nullif(sum(sales_cents), 0)) / 100 AS b2b
    FROM ${report_lines}
    GROUP BY ROLLUP (year_month)
),
metrics AS (
    SELECT
        period_name,
        unnest(['profit_margin_pct', 'return_rate_pct', 'b2b_share_pct', 'average_rating', 'discount_frequency_pct'])
            AS metric,
        unnest([
            record.overall_profit_margin_pct, record.return_rate_pct, coalesce(b2b, 0), record.average_rating,
            record.discount_frequency_pct
        ]) AS metric_value,
        unnest([19, 8, 30, 4.1, 50])::DOUBLE AS target
    FROM periods
)
SELECT *, CASE
    WHEN metric IN ('profit_margin_pct', 'b2b_share_pct') THEN metric_value > target
    WHEN metric = 'average_rating' THEN metric_value >= target
    ELSE metric_value < target
END AS is_met
FROM metrics
