-- An aggregate over report lines.
coalesce(round(sum(sales_cents) / nullif(count(DISTINCT order_id), 0)) / 100, 0)
