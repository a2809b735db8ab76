SELECT
    (SELECT coalesce(list(r ORDER BY return_count DESC, return_reason), []) FROM ${mart_return_reasons} r)
        AS return_reasons,
    (SELECT coalesce(list(r ORDER BY delivery_speed_category), []) FROM ${mart_delivery_speed} r) AS delivery_speed,
    (SELECT coalesce(list(r ORDER BY shipping_method NULLS FIRST), []) FROM ${mart_shipping_methods} r)
        AS shipping_methods
