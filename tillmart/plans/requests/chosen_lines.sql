-- Each distinct choice among the requests in "asked", with every line that passes its filters.
SELECT choice, lines.*
FROM (SELECT DISTINCT choice, start_month, end_month, category, channel FROM asked)
JOIN ${report_lines} lines
    ON year_month BETWEEN coalesce(start_month, '') AND coalesce(end_month, 'open')
    AND (category IS NULL OR category = product_category)
    AND (channel IS NULL OR channel = sales_channel)
