-- The rows of "filled" with standard labels.
SELECT * EXCLUDE (titled) REPLACE (
    CASE titled[1] WHEN 'Non Binary' THEN 'Non-binary' ELSE titled[1] END AS customer_gender,
    CASE titled[2] WHEN 'Nrw' THEN 'North Rhine-westphalia' WHEN 'North East' THEN 'Northeast' ELSE titled[2] END
        AS region,
    titled[3] AS city,
    titled[4] AS product_category,
    titled[5] AS order_status,
    CASE titled[6] WHEN 'Debitcard' THEN 'Debit Card' WHEN 'Paypal' THEN 'PayPal' ELSE titled[6] END AS payment_method
)
FROM (
    SELECT *, list_transform(
        [customer_gender, region, city, product_category, order_status, payment_method], lambda label: ${title_case}
    ) AS titled
    FROM filled
)
