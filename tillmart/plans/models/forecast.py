"""Forecast monthly revenue per category for the next six months.

Each forecast is the category's trailing twelve-month average revenue, multiplied by the overall yearly growth
factor and the month's seasonal index. Growth and seasonality are pooled across categories because a single
category is too noisy to estimate them. All steps run on data aggregated to one row per category and month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tillmart.functions.months import format_month
from tillmart.operators.frames import explode_variants
from tillmart.operators.measures import totals
from tillmart.operators.sales import Sales
from tillmart.sources.workspace import materialize

HORIZON_MONTHS = 6


def forecast_revenue(sales: Sales) -> DataFrame:
    """Return a ``future`` forecast and a ``backtest`` that predicts the latest months from earlier data only."""
    monthly_df = materialize(
        totals(sales, ["product_category", "calendar_month"], ["revenue"]),
        "category-months",
    )
    month_range = monthly_df.agg(
        F.min("calendar_month"), F.max("calendar_month")
    ).first()
    first_month, last_month = (lit(month).cast("bigint") for month in month_range)

    # The forecast origin is the last month of data that a phase may use.
    phases = explode_variants(
        "phase",
        {
            "backtest": {"origin": last_month - HORIZON_MONTHS},
            "future": {"origin": last_month},
        },
    )
    history_df = (
        monthly_df.select(
            "product_category", "calendar_month", col("revenue").cast("double"), phases
        )
        .withColumns(
            {
                "age": expr("origin - calendar_month"),
                "known_months": col("origin") - first_month + 1,
            }
        )
        .where("age >= 0")
    )
    levels_df = (
        history_df.where("age < 12")
        .groupBy("phase", "product_category")
        .agg(expr("sum(revenue / least(known_months, 12)) AS level"))
    )
    forecast_months_df = (
        monthly_df.select("product_category")
        .dropna()
        .distinct()
        .select("*", phases)
        .withColumn("ahead", explode(sequence(lit(1), lit(HORIZON_MONTHS))))
        .withColumn("calendar_month", expr("origin + ahead"))
    )
    forecast_expr = "greatest(level, 0) * coalesce(growth, 1) * coalesce(season, 1)"
    return (
        forecast_months_df.join(levels_df, ["phase", "product_category"], "left")
        .join(_fit_yearly_growth(history_df), "phase", "left")
        .join(_compute_seasonal_indices(history_df), ["phase", "ahead"], "left")
        .join(monthly_df, ["product_category", "calendar_month"], "left")
        .select(
            "product_category",
            format_month(col("calendar_month")).alias("year_month"),
            "phase",
            when(
                col("phase") == "backtest", zeroifnull("revenue").cast("double")
            ).alias("actual_revenue"),
            F.round(expr(forecast_expr), 2).alias("forecast_revenue"),
        )
    )


def _select_full_years(history_df: DataFrame) -> DataFrame:
    """Filter to complete years counted back from the forecast origin and add a zero-based ``years_ago``."""
    return history_df.withColumn("years_ago", expr("age div 12")).where(
        "years_ago < known_months div 12"
    )


def _fit_yearly_growth(history_df: DataFrame) -> DataFrame:
    """Estimate each phase's yearly growth factor with a log-linear fit. Requires at least two full years."""
    yearly_df = (
        _select_full_years(history_df)
        .groupBy("phase", "years_ago")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return (
        yearly_df.groupBy("phase")
        .agg(expr("exp(-regr_slope(ln(revenue), years_ago)) AS growth"))
        .dropna()
    )


def _compute_seasonal_indices(history_df: DataFrame) -> DataFrame:
    """Compute the seasonal index (revenue relative to an average month) per phase and month ``ahead``."""
    grouped_by_month = _select_full_years(history_df).groupBy(
        "phase", expr("int(12 - age % 12) AS ahead")
    )
    weights_df = grouped_by_month.agg(expr("greatest(sum(revenue), 0) AS weight"))
    seasonal_index = try_divide(
        12 * col("weight"), F.sum("weight").over(Window.partitionBy("phase"))
    )
    return weights_df.select("phase", "ahead", seasonal_index.alias("season"))
