SELECT *, NULL::BIGINT AS feed_id
FROM ${distinct_lines}
WHERE transaction_id NOT IN (SELECT transaction_id FROM transaction_feed)
UNION ALL BY NAME
SELECT * EXCLUDE (sent_at, change_kind) FROM ${newest_messages} WHERE change_kind != 'void'
