SELECT transaction_id, order_month, order_quarter, day_name, is_weekend, order_hour, day_part, year_month
FROM ${report_lines}
