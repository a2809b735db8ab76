WITH points AS (
    SELECT product_category, 100 * profit_cents / sales_cents AS margin, discount_percentage AS discount
    FROM ${report_lines}
    WHERE sales_amount > 0 AND profit IS NOT NULL AND NOT isnan(discount_percentage)
),
fits AS (
    SELECT
        product_category,
        count(*) AS line_count,
        count(DISTINCT discount) > 1 AS has_fit,
        if(has_fit, regr_intercept(margin, discount), NULL) AS intercept,
        if(has_fit, if(count(DISTINCT margin) > 1, regr_slope(margin, discount), 0), NULL) AS slope,
        if(has_fit AND count(DISTINCT margin) > 1, corr(margin, discount) ^ 2, NULL) AS r_squared
    FROM points
    GROUP BY product_category
)
SELECT * EXCLUDE (has_fit), if(slope < 0, -intercept / slope, NULL) AS break_even_discount FROM fits
