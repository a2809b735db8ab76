SELECT
    (row_number() OVER (ORDER BY revenue DESC, country NULLS FIRST, region NULLS FIRST))::INT AS revenue_rank,
    country,
    region,
    coalesce(country, 'null') || ' — ' || coalesce(region, 'null') AS chart_label,
    revenue
FROM ${mart_regional}
QUALIFY revenue_rank <= 10
