-- An aggregate over report lines.
coalesce(sum(sales_cents), 0) / 100
