WITH accepted AS MATERIALIZED (FROM ${csv_split_lines} ANTI JOIN ${csv_rejected_lines} USING (line_id))
SELECT
    line_id,
    fields[1] AS transaction_id,
    fields[2] AS order_id,
    fields[3]::DATE AS order_date,
    fields[4] AS order_time,
    fields[5]::INT AS order_year,
    fields[6] AS order_status,
    fields[7] AS customer_id,
    fields[8] AS customer_name,
    fields[9]::INT AS customer_age,
    fields[10] AS customer_gender,
    fields[11] AS customer_segment,
    fields[12] AS store_id,
    fields[13] AS store_name,
    fields[14] AS country,
    fields[15] AS region,
    fields[16] AS city,
    fields[17] AS sales_channel,
    fields[18] AS product_id,
    fields[19] AS product_name,
    fields[20] AS product_category,
    fields[21] AS product_subcategory,
    fields[22]::INT AS quantity,
    fields[23]::DECIMAL(12, 2) AS unit_price,
    fields[24]::DOUBLE AS discount_percentage,
    fields[25]::DECIMAL(12, 2) AS sales_amount,
    fields[26]::DECIMAL(12, 2) AS cost_amount,
    fields[27]::DECIMAL(12, 2) AS profit,
    fields[28] AS shipping_method,
    fields[29]::INT AS delivery_days,
    fields[30] AS return_flag,
    fields[31] AS return_reason,
    fields[32]::DOUBLE AS customer_rating,
    fields[33]::INT AS inventory_level,
    fields[34] AS promotion_code,
    fields[35] AS sales_representative,
    fields[36] AS payment_method
FROM accepted
