-- An aggregate over report lines.
round(100 * sum(delivery_days) / nullif(count(delivery_days), 0)) / 100
