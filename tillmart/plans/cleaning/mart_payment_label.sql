-- An expression: "payment_method" as the marts spell it.
list_transform(
    [regexp_replace(payment_method, '[ \t\n\v\f\r]+', ' ', 'g')],
    lambda label: CASE ${title_case} WHEN 'Paypal' THEN 'PayPal' WHEN 'Upi' THEN 'UPI' ELSE ${title_case} END
)[1]
