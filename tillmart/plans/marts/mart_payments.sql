WITH paid AS ${report_lines}
SELECT
    payment_method,
    count(DISTINCT transaction_id) AS transaction_count,
    ${revenue} AS revenue,
    round(10000 * count(DISTINCT transaction_id) / (SELECT count(DISTINCT transaction_id) FROM paid)) / 100
        AS share_of_transactions_pct
FROM paid
GROUP BY payment_method
ORDER BY revenue DESC, payment_method
