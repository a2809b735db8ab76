-- The clean table. Versions of one transaction may take their sequence numbers in any order.
WITH filled AS ${filled_lines}
SELECT * FROM ${featured_lines}
