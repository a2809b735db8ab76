WITH records (mart, revenue, orders, customers) AS (
    SELECT 'monthly', revenue, orders_count, customers_count FROM ${mart_monthly}
    UNION ALL SELECT 'categories', revenue, orders_count, NULL FROM ${mart_categories}
    UNION ALL SELECT 'subcategories', revenue, NULL, NULL FROM ${mart_subcategories}
    UNION ALL SELECT 'regional', revenue, orders_count, customers_count FROM ${mart_regional}
    UNION ALL SELECT 'channels', revenue, orders_count, NULL FROM ${mart_channels}
    UNION ALL SELECT 'segments', revenue, orders_count, customer_count FROM ${mart_segments}
    UNION ALL SELECT 'demographics', revenue, NULL, customer_count FROM ${mart_demographics}
    UNION ALL SELECT 'payments', revenue, NULL, NULL FROM ${mart_payments}
    UNION ALL SELECT 'shipping_methods', revenue, NULL, NULL FROM ${mart_shipping_methods}
),
marts (mart, has_orders, has_customers) AS (
    VALUES
        ('monthly', true, true), ('categories', true, false), ('subcategories', false, false),
        ('regional', true, true), ('channels', true, false), ('segments', true, true),
        ('demographics', false, true), ('payments', false, false), ('shipping_methods', false, false)
),
headline AS ${mart_kpis}
SELECT
    mart,
    count(revenue) AS record_count,
    coalesce(sum(round(revenue * 100)), 0) / 100 AS revenue_sum,
    revenue_sum - (SELECT total_revenue FROM headline) AS revenue_gap,
    if(has_orders, coalesce(sum(orders), 0) - (SELECT total_orders FROM headline), NULL)::BIGINT AS orders_excess,
    if(has_customers, coalesce(sum(customers), 0) - (SELECT total_customers FROM headline), NULL)::BIGINT
        AS customers_excess
FROM marts
LEFT JOIN records USING (mart)
GROUP BY mart, has_orders, has_customers
