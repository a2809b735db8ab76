-- The clean table, with the accepted records in the place of the raw lines.
WITH loaded AS (SELECT * EXCLUDE (line_id) FROM ${csv_typed_load})
SELECT * FROM (WITH transaction_lines AS (FROM loaded) SELECT * FROM ${clean_table_rebuild})
