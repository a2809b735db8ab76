WITH options AS (
    SELECT DISTINCT
        unnest(['month', 'category', 'channel']) AS facet,
        unnest([year_month, product_category, sales_channel]) AS facet_value,
        unnest([strftime(order_date, '%b ') || order_year, product_category, sales_channel]) AS caption
    FROM ${report_lines}
)
SELECT facet, facet_value, (row_number() OVER (PARTITION BY facet ORDER BY facet_value))::INT AS option_no, caption
FROM options
WHERE facet_value IS NOT NULL
