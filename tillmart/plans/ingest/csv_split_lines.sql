-- The lines that are neither empty nor headers, with their fields if there are exactly 36 well-quoted ones.
SELECT *, CASE
    WHEN regexp_full_match(line_text || ',', '(("([^"\r\n]|"")*"|[^",\r\n]*),){36}')
    THEN list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
    )
END AS fields
FROM transaction_csv
WHERE line_text != '' AND NOT starts_with(lower(line_text), 'transaction_id,')
