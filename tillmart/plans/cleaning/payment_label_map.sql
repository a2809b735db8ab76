WITH spellings AS (
    SELECT payment_method AS raw_label, coalesce(payment_method, 'Other') AS label, count(*) AS line_count
    FROM ${distinct_lines}
    GROUP BY ALL
),
cleaned AS (
    SELECT *, CASE ${title_case} WHEN 'Debitcard' THEN 'Debit Card' WHEN 'Paypal' THEN 'PayPal' ELSE ${title_case} END
        AS payment_method
    FROM spellings
)
SELECT raw_label, payment_method AS clean_label, ${mart_payment_label} AS mart_label, line_count
FROM cleaned
