SELECT
    age_group,
    (row_number() OVER (ORDER BY list_position(['<25', '25-34', '35-49', '50+', 'Unknown'], age_group)))::INT AS row_no,
    coalesce(sum(sales_cents) FILTER (customer_gender = 'Female'), 0) / 100 AS female,
    coalesce(sum(sales_cents) FILTER (customer_gender = 'Male'), 0) / 100 AS male,
    coalesce(sum(sales_cents) FILTER (customer_gender = 'Non-binary'), 0) / 100 AS non_binary,
    coalesce(sum(sales_cents) FILTER (customer_gender = 'Unspecified'), 0) / 100 AS unspecified,
    coalesce(sum(sales_cents) FILTER (customer_gender NOT IN ('Female', 'Male', 'Non-binary', 'Unspecified')), 0) / 100
        AS other_labels
FROM ${report_lines}
GROUP BY age_group
