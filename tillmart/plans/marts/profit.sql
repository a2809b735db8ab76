-- An aggregate over report lines.
coalesce(sum(profit_cents), 0) / 100
