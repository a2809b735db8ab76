SELECT DISTINCT
    sale.feed_id AS sale_feed_id,
    back.feed_id AS return_feed_id,
    transaction_id,
    sale.sales_amount,
    coalesce(back.return_reason, 'Not Stated') AS return_reason,
    ((epoch_us(back.sent_at) - epoch_us(sale.sent_at)) // 3600000000)::INT AS hours_to_return
FROM transaction_feed sale
JOIN transaction_feed back USING (transaction_id)
WHERE sale.change_kind = 'new'
    AND back.change_kind = 'amend'
    AND back.return_flag = 'Yes'
    AND epoch_us(back.sent_at) - epoch_us(sale.sent_at) BETWEEN 0 AND 720 * 3600000000
