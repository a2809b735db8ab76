SELECT transaction_id, profit_margin_pct, unit_cost, discount_amount, has_discount, is_profitable
FROM ${clean_table_rebuild}
