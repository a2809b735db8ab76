-- The rows of "compared", which have current_value and previous_value, with their trend.
SELECT
    *,
    round(1000 * round(100 * (current_value - previous_value)) / nullif(abs(round(100 * previous_value)), 0)) / 10
        AS trend_pct,
    CASE WHEN previous_value != 0 THEN if(current_value >= previous_value, 'up', 'down') END AS direction
FROM compared
