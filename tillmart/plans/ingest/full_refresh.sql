WITH loaded AS (SELECT * EXCLUDE (line_id) FROM ${csv_typed_load}), kept AS (SELECT DISTINCT * FROM loaded)
SELECT
    (SELECT count(*) FROM loaded) AS accepted_lines,
    (SELECT count(*) FROM ${csv_rejected_lines}) AS rejected_lines,
    (SELECT count(*) FROM loaded) - (SELECT count(*) FROM kept) AS duplicate_count,
    (SELECT count(*) FROM kept) AS clean_rows,
    *
FROM (WITH transaction_lines AS (FROM loaded) SELECT * FROM ${mart_kpis})
