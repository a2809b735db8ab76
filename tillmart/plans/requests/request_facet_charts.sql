WITH asked AS (
    SELECT
        * REPLACE (
            if(dataset = 'categories', NULL, category) AS category, if(dataset = 'channels', NULL, channel) AS channel
        ),
        if(dataset = 'categories', r.category, r.channel) AS ignored
    FROM ${accepted_requests} r
    WHERE dataset IN ('categories', 'channels')
),
bars AS (
    SELECT
        choice,
        if(dataset = 'categories', product_category, sales_channel) AS facet_value,
        ${revenue} AS revenue,
        ${profit} AS profit,
        count(DISTINCT order_id) AS orders_count,
        coalesce(round(10000 * sum(sales_cents) / nullif(sum(sum(sales_cents)) OVER (PARTITION BY choice), 0)) / 100, 0)
            AS share_pct
    FROM ${chosen_lines}
    JOIN (SELECT DISTINCT choice, dataset FROM asked) USING (choice)
    GROUP BY choice, facet_value
)
SELECT request_id, bars.* EXCLUDE (choice), coalesce(ignored = facet_value, false) AS is_selected
FROM asked
JOIN bars USING (choice)
