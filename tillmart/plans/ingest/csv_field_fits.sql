-- Every field of the well-shaped lines, with the types that its text fits.
SELECT
    *,
    regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS INT) IS NOT NULL AS fits_int,
    regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) IS NOT NULL AS fits_bigint,
    regexp_full_match(text, '[+-]?\d+(\.\d+)?') AS fits_double,
    regexp_full_match(text, '[+-]?0*\d{1,10}(\.\d\d?0*)?') AS fits_money,
    regexp_full_match(text, '\d{4}-\d\d-\d\d') AND coalesce(try_cast(text AS DATE) >= '0001-01-01', false) AS fits_date
FROM (SELECT line_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS text FROM ${csv_split_lines})
