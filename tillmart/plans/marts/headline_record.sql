-- An aggregate over report lines: a struct of the 15 headline measures. Rows without a line count for nothing.
struct_pack(
    total_revenue := ${revenue},
    total_profit := ${profit},
    total_cost := coalesce(sum(cost_amount), 0)::DOUBLE,
    total_orders := count(DISTINCT order_id),
    total_transactions := count(DISTINCT transaction_id),
    total_customers := count(DISTINCT customer_id),
    total_units_sold := coalesce(sum(quantity), 0)::BIGINT,
    average_rating := coalesce(${mean_rating}, 0),
    average_delivery_days := coalesce(${mean_delivery_days}, 0),
    return_rate_pct := coalesce(round(10000 * sum(is_returned) / count(order_id)) / 100, 0),
    discount_frequency_pct := coalesce(round(10000 * sum(has_discount) / count(order_id)) / 100, 0),
    profitable_orders_pct := coalesce(round(10000 * sum(is_profitable) / count(order_id)) / 100, 0),
    overall_profit_margin_pct := ${profit_margin},
    average_order_value := ${order_value},
    average_customer_spend := coalesce(round(sum(sales_cents) / nullif(count(DISTINCT customer_id), 0)) / 100, 0)
)
