"""Regression of line-level profit margin on discount percentage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regr_r2, regr_slope, try_divide, when

from tillmart.functions.numbers import to_cents, known
from tillmart.operators.sales import Sales


def regress_margin_on_discount(sales: Sales) -> DataFrame:
    """Fit an OLS regression of margin on discount per category, with a break-even discount for negative slopes."""
    valid_sales = sales.where(
        lambda sales_amount, profit, discount_percentage: (
            (sales_amount > 0)
            & profit.isNotNull()
            & known(discount_percentage).isNotNull()
        )
    )
    # Divide whole cents so that equal margins give identical doubles and a constant margin can be detected.
    sales_with_margin = valid_sales.with_columns(
        margin=lambda profit, sales_amount: 100
        * to_cents(profit)
        / to_cents(sales_amount)
    )
    margin = col("margin")
    discount = col("discount_percentage")
    discount_varies, margin_varies = (
        F.min(column) < F.max(column) for column in (discount, margin)
    )
    slope = when(
        discount_varies,
        when(margin_varies, regr_slope(margin, discount)).otherwise(0.0),
    )
    intercept = avg(margin) - slope * avg(discount)
    return (
        sales_with_margin.lines("product_category", "margin", "discount_percentage")
        .groupBy("product_category")
        .agg(
            count("*").alias("line_count"),
            intercept.alias("intercept"),
            slope.alias("slope"),
            when(discount_varies & margin_varies, regr_r2(margin, discount)).alias(
                "r_squared"
            ),
            when(slope < 0, try_divide(-intercept, slope)).alias("break_even_discount"),
        )
    )
