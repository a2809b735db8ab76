-- The copy that counts for each run and file name, with its content if that is valid JSON.
SELECT *, CASE WHEN json_valid(file_text) THEN file_text::JSON END AS content
FROM stored_exports
QUALIFY row_number() OVER (PARTITION BY run_id, file_name ORDER BY written_at DESC, file_id DESC) = 1
