WITH sold AS ${report_lines},
slices (subject, group_label, item_count, amount) AS (
    SELECT 'return_reason', if(return_reason IN ('Damaged', 'Defective'), 'Quality Fault', return_reason),
        count(*), ${revenue}
    FROM sold
    WHERE is_returned = 1
    GROUP BY ALL
    UNION ALL
    SELECT 'payment', if(payment_method IN ('PayPal', 'Apple Pay'), 'Digital Wallet', payment_method),
        count(DISTINCT transaction_id), ${revenue}
    FROM sold
    GROUP BY ALL
)
SELECT *, round(10000 * item_count / sum(item_count) OVER (PARTITION BY subject)) / 100 AS share_pct FROM slices
