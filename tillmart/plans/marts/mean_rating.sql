-- An aggregate over report lines.
round(sum(round(customer_rating * 1000000)) / nullif(count(customer_rating) * 10000, 0)) / 100
