"""Reports on delivery delay hotspots and product return rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, sqrt, when

from tillmart.operators.frames import join_null_safe
from tillmart.operators.measures import build_sum_exprs
from tillmart.operators.sales import Sales
from tillmart.sources.workspace import materialize

DELAY_THRESHOLD_DAYS = 5
IS_LATE_RETURN = "return_flag = 'Yes' AND return_reason = 'Late Delivery'"

# Flag a product if it has at least this many lines and its 95% confidence interval is entirely above its category's rate.
MIN_LINES = 30
CONFIDENCE_Z_SCORE = 1.96


def find_delay_hotspots(sales: Sales) -> DataFrame:
    """Compare observed and expected delayed line counts per shipping method and store.

    The expected count applies the overall delay rate for each line's shipping method and month (indirect
    standardization), so a ``delay_ratio`` above 1 is not explained by the method or by seasonality.
    """
    group_keys = ["shipping_method", "store_id"]
    stratum_keys = ["shipping_method", "month"]
    total_names = (
        "line_count",
        "delayed_count",
        "late_return_count",
        "late_returned_value",
    )
    delivery_stats_df = (
        sales.lines(
            *group_keys,
            "month",
            "delivery_days",
            "return_flag",
            "return_reason",
            "sales_amount",
        )
        .groupBy(*group_keys, "month", "delivery_days")
        .agg(
            count("*").alias("line_count"),
            count_if(col("delivery_days") >= DELAY_THRESHOLD_DAYS).alias(
                "delayed_count"
            ),
            expr(f"count_if({IS_LATE_RETURN}) AS late_return_count"),
            expr(
                f"sum(sales_amount) FILTER (WHERE {IS_LATE_RETURN}) AS late_returned_value"
            ),
        )
    )
    delivery_stats_df = materialize(delivery_stats_df, "delay-cells")
    baseline_df = delivery_stats_df.groupBy(stratum_keys).agg(
        expr("sum(delayed_count) / sum(line_count) AS usual_share")
    )
    histogram_df = (
        join_null_safe(delivery_stats_df, baseline_df, stratum_keys)
        .groupBy(*group_keys, "delivery_days")
        .agg(
            *build_sum_exprs(*total_names),
            expr("sum(line_count * usual_share) AS expected_delayed"),
        )
    )
    # Each window partition holds only one aggregated row per delivery_days value.
    non_null_count = F.sum(expr("if(delivery_days IS NULL, 0, line_count)"))
    window = Window.partitionBy(group_keys)
    reaches_p90 = 10 * non_null_count.over(
        window.orderBy("delivery_days")
    ) >= 9 * non_null_count.over(window)
    return (
        histogram_df.withColumn("high_days", when(reaches_p90, col("delivery_days")))
        .groupBy(group_keys)
        .agg(
            *build_sum_exprs(*total_names, "expected_delayed"),
            F.min("high_days").alias("p90_days"),
        )
        .selectExpr(
            *group_keys,
            *("line_count", "delayed_count", "expected_delayed"),
            "try_divide(delayed_count, expected_delayed) AS delay_ratio",
            *(
                "p90_days",
                "late_return_count",
                "double(late_returned_value) AS late_returned_value",
            ),
        )
    )


def audit_returns(sales: Sales) -> DataFrame:
    """List products with returns and their top reason, flagging return rates significantly above the category rate."""
    product_keys = ["product_category", "product_id"]
    reason = when(col("return_flag") == "Yes", col("return_reason")).alias("reason")
    products_df = (
        sales.lines(*product_keys, "return_flag", "return_reason", "sales_amount")
        .groupBy(*product_keys, reason)
        .agg(count("*").alias("lines"), *build_sum_exprs("sales_amount"))
        .groupBy(product_keys)
        .agg(
            F.sum("lines").alias("line_count"),
            expr("sum(lines) FILTER (WHERE reason IS NOT NULL) AS return_count"),
            expr(
                "double(sum(sales_amount) FILTER (WHERE reason IS NOT NULL)) AS returned_value"
            ),
            expr("min(struct(-lines, reason)) FILTER (WHERE reason IS NOT NULL)")[
                "reason"
            ].alias("top_reason"),
        )
    )
    products_df = materialize(products_df, "product-returns")
    category_rates_df = products_df.groupBy("product_category").agg(
        expr("100 * sum(return_count) / sum(line_count) AS category_rate_pct")
    )
    line_count = col("line_count")
    return_count = col("return_count")
    lower_bound_pct = 100 * _wilson_lower_bound(
        return_count / line_count, line_count.cast("double")
    )
    return join_null_safe(
        products_df.where(return_count > 0), category_rates_df, ["product_category"]
    ).select(
        *(*product_keys, line_count, return_count),
        (100 * return_count / line_count).alias("return_rate_pct"),
        "category_rate_pct",
        lower_bound_pct.alias("rate_low_pct"),
        (
            (line_count >= MIN_LINES) & (lower_bound_pct > col("category_rate_pct"))
        ).alias("is_flagged"),
        *("returned_value", "top_reason"),
    )


def _wilson_lower_bound(rate: Column, trials: Column) -> Column:
    margin = CONFIDENCE_Z_SCORE * sqrt(
        rate * (1 - rate) / trials + CONFIDENCE_Z_SCORE**2 / (4 * trials * trials)
    )
    return (rate + CONFIDENCE_Z_SCORE**2 / (2 * trials) - margin) / (
        1 + CONFIDENCE_Z_SCORE**2 / trials
    )
