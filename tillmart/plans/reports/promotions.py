"""Promotion code reports: sales, discount spend and incremental revenue."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    nullif,
    sqrt,
    struct,
    trim,
    upper,
    var_samp,
    when,
    zeroifnull,
)

from tillmart.functions.labels import PLACEHOLDERS
from tillmart.functions.rules import get_source_columns
from tillmart.operators.cleaning import clean_columns, get_raw_source_columns
from tillmart.operators.dedupe import distinct_rows
from tillmart.operators.measures import (
    get_required_columns,
    build_additive_terms,
    summarize,
    build_sum_exprs,
    get_required_totals,
)
from tillmart.operators.sales import Sales

NO_CODE = PLACEHOLDERS["promotion_code"]
SEVERAL_CODES = "Several Codes"

# Orders are compared only with orders that match on all of these columns.
MATCHING_COLUMNS = ("month", "sales_channel", "customer_segment")

# Half-width of a 95% confidence interval, in standard errors.
CONFIDENCE_Z_SCORE = 1.96


def standard_code(promotion_code: Column) -> Column:
    """Trim and upper-case a promotion code, leaving the ``NO_CODE`` placeholder unchanged."""
    return when(promotion_code == NO_CODE, NO_CODE).otherwise(
        upper(trim(promotion_code))
    )


def _with_standard_codes(sales: Sales, columns: list[str]) -> Sales:
    """Normalize promotion codes. Raw codes are upper-cased before imputation so none can collide with the placeholder."""
    if sales.is_clean or sales.conditions:
        return sales.with_columns(promotion_code=standard_code)
    source_columns = get_source_columns([*columns, "promotion_code"], sales.rules)
    lines_df = distinct_rows(sales.table, get_raw_source_columns(source_columns))
    return sales.cleaned_as(
        clean_columns(
            lines_df.withColumn("promotion_code", upper(trim("promotion_code"))),
            source_columns,
        )
    )


def _aggregate_orders(sales: Sales) -> DataFrame:
    """Aggregate to one row per order, using the code on any line and the (month, channel, segment) that sorts first."""
    amount_names = ("revenue", "discount_amount")
    columns = ["order_id", *MATCHING_COLUMNS, *get_required_columns(amount_names)]
    line_code = nullif("promotion_code", lit(NO_CODE))
    order_code = when(F.min(line_code) < F.max(line_code), SEVERAL_CODES).otherwise(
        coalesce(F.min(line_code), lit(NO_CODE))
    )
    return (
        _with_standard_codes(sales, columns)
        .lines(*columns, "promotion_code")
        .select(
            "order_id",
            "promotion_code",
            struct(*MATCHING_COLUMNS).alias("setting"),
            *build_additive_terms(*amount_names),
        )
        .groupBy("order_id")
        .agg(
            F.min("setting").alias("setting"),
            order_code.alias("promotion_code"),
            *build_sum_exprs(*amount_names),
        )
        .select("setting.*", "promotion_code", *amount_names)
    )


def promotion_performance(sales: Sales) -> DataFrame:
    """Aggregate sales by order year and promotion code, treating sales without a code as a separate group."""
    base_measures = (
        "line_count",
        "orders_count",
        "revenue",
        "profit",
        "discount_amount",
    )
    measure_names = (*base_measures, "profit_margin_pct", "aov", "return_rate_pct")
    normalized_sales = _with_standard_codes(
        sales, ["order_year", *get_required_columns(get_required_totals(measure_names))]
    )
    return summarize(normalized_sales, ["order_year", "promotion_code"], measure_names)


def incremental_revenue(sales: Sales) -> DataFrame:
    """Estimate each promotion code's incremental revenue against matched control orders without a code.

    An entire order is attributed to the code on any of its lines; orders with multiple codes form a separate group.
    An order's baseline is the mean revenue of the control orders in the same month, channel and segment (exact
    matching), which controls for seasonality and customer mix during a campaign. Orders with fewer than two
    controls count in ``orders_count`` and ``revenue`` but have no baseline; the other metrics cover only the
    ``matched_orders``. ``incremental_revenue`` is net of the discount, so ``return_on_discount`` is about -1 for
    a code with no effect on baskets and 0 for one that breaks even.

    This measures basket size uplift only. Sales lines do not show which orders would not have been placed without
    the code, so the estimate is a lower bound if the code also generated new orders.
    """
    strata_df = (
        _aggregate_orders(sales)
        .groupBy(*MATCHING_COLUMNS, "promotion_code")
        .agg(
            count("*").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.sum("discount_amount").alias("discount"),
            var_samp("revenue").alias("variance"),
        )
    )
    is_control_group = (col("promotion_code") == NO_CODE) & (col("orders") >= 2)
    control_stats = when(is_control_group, struct("orders", "revenue", "variance"))
    matched_control_stats = F.max(control_stats).over(
        Window.partitionBy(*MATCHING_COLUMNS)
    )

    def sum_matched(sql_expr: str) -> Column:
        return expr(f"sum({sql_expr}) FILTER (WHERE peers IS NOT NULL)")

    baseline = sum_matched("orders * double(peers.revenue) / peers.orders")
    uplift = sum_matched("revenue") - baseline
    discount_spend = sum_matched("discount").cast("double")
    variance = sum_matched(
        "orders * coalesce(variance, peers.variance) + pow(orders, 2) * peers.variance / peers.orders"
    )
    margin_of_error = CONFIDENCE_Z_SCORE * sqrt(variance)
    return (
        strata_df.withColumn("peers", matched_control_stats)
        .where(col("promotion_code") != NO_CODE)
        .groupBy("promotion_code")
        .agg(
            F.sum("orders").alias("orders_count"),
            F.sum("revenue").cast("double").alias("revenue"),
            zeroifnull(sum_matched("orders")).alias("matched_orders"),
            discount_spend.alias("discount_spend"),
            F.round(baseline, 2).alias("baseline_revenue"),
            F.round(uplift, 2).alias("incremental_revenue"),
            F.round(uplift - margin_of_error, 2).alias("incremental_low"),
            F.round(uplift + margin_of_error, 2).alias("incremental_high"),
            F.round(when(discount_spend > 0, uplift / discount_spend), 3).alias(
                "return_on_discount"
            ),
        )
    )
