WITH names AS (SELECT unnest(['customer_age', 'delivery_days', 'customer_rating', 'inventory_level']) AS column_name),
numbers AS (
    SELECT
        unnest(['customer_age', 'delivery_days', 'customer_rating', 'inventory_level']) AS column_name,
        unnest([customer_age, delivery_days, customer_rating, inventory_level]) AS x
    FROM transaction_lines
),
placed AS (
    SELECT *, x - avg(x) OVER same AS deviation, cume_dist() OVER (same ORDER BY x) AS share
    FROM numbers
    WHERE NOT isnan(x)
    WINDOW same AS (PARTITION BY column_name)
)
SELECT
    column_name,
    count(x) AS value_count,
    avg(x) AS mean_value,
    stddev_samp(x) AS stddev_value,
    min(x) AS min_value,
    min(x) FILTER (share >= 0.25) AS p25,
    min(x) FILTER (share >= 0.5) AS p50,
    min(x) FILTER (share >= 0.75) AS p75,
    max(x) AS max_value,
    if(min(x) < max(x), avg(deviation ^ 3) / avg(deviation ^ 2) ^ 1.5, NULL) AS skewness,
    if(min(x) < max(x), avg(deviation ^ 4) / avg(deviation ^ 2) ^ 2 - 3, NULL) AS kurtosis
FROM names
LEFT JOIN placed USING (column_name)
GROUP BY column_name
