-- The feed's new sales, each line once.
SELECT DISTINCT * EXCLUDE (feed_id, sent_at, change_kind) FROM transaction_feed WHERE change_kind = 'new'
