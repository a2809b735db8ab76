SELECT return_reason, count(*) AS return_count, ${revenue} AS returned_value
FROM ${report_lines}
WHERE is_returned = 1
GROUP BY ALL
ORDER BY return_count DESC, return_reason
