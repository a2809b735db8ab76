-- The raw lines without exact copies.
SELECT DISTINCT * FROM transaction_lines
