-- An aggregate over report lines.
coalesce(round(10000 * sum(profit_cents) / nullif(sum(sales_cents), 0)) / 100, 0)
