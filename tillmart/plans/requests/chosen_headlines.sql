-- Each request in "asked" with its headline record.
SELECT asked.*, record.*
FROM asked
JOIN (
    SELECT choice, ${headline_record} AS record
    FROM (SELECT DISTINCT choice FROM asked)
    LEFT JOIN ${chosen_lines} USING (choice)
    GROUP BY choice
) USING (choice)
