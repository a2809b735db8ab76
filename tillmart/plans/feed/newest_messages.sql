-- The message that counts for each transaction.
SELECT *
FROM transaction_feed
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY sent_at DESC, feed_id DESC) = 1
