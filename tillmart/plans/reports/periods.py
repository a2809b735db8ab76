"""Yearly, quarterly and monthly reports. Their window functions see only one aggregated row per period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from tillmart.functions.numbers import change_pct, percent
from tillmart.functions.targets import TARGETS
from tillmart.operators.frames import explode_variants, create_values_df, union_all
from tillmart.operators.measures import (
    sum_by_keys,
    measures,
    totals,
    get_required_totals,
)
from tillmart.operators.sales import Sales

B2B_CHANNEL = "B2B Portal"


def annual_summary(sales: Sales) -> DataFrame:
    """Aggregate sales by order year, with year-over-year growth where the previous calendar year has revenue."""
    measure_names = (
        "revenue",
        "profit",
        "orders_count",
        "transaction_count",
        "customers_count",
        "lines_per_order",
    )
    prior_year_revenue = F.sum("revenue").over(
        Window.orderBy(col("order_year").cast("bigint")).rangeBetween(-1, -1)
    )
    yoy_growth = change_pct(col("revenue"), prior_year_revenue, digits=2)
    yearly_df = totals(sales, ["order_year"], get_required_totals(measure_names))
    return yearly_df.select(
        "order_year", *measures(*measure_names), yoy_growth.alias("growth_pct")
    )


def quarter_seasonality(sales: Sales) -> DataFrame:
    """Aggregate sales by order year and quarter, with each quarter's share of annual revenue."""
    group_keys = ["order_year", "order_quarter"]
    measure_names = ("line_count", "revenue", "profit", "profit_margin_pct")
    revenue_share = percent(
        col("revenue"), F.sum("revenue").over(Window.partitionBy("order_year"))
    )
    return totals(sales, group_keys, get_required_totals(measure_names)).select(
        *group_keys, *measures(*measure_names), revenue_share.alias("share_of_year_pct")
    )


def _b2b_revenue(sales_channel: Column, sales_amount: Column) -> Column:
    return when(sales_channel == B2B_CHANNEL, sales_amount)


def watch_metrics(sales: Sales) -> DataFrame:
    """Compare each metric in ``TARGETS`` with its target, per month and overall (period ``all``)."""
    measure_names = [name for name in TARGETS if name != "b2b_share_pct"]
    total_names = [*get_required_totals(measure_names), "b2b_revenue"]
    monthly_df = totals(
        sales.with_columns(b2b_revenue=_b2b_revenue), ["year_month"], total_names
    ).withColumn("period_name", explode(array("year_month", lit("all"))))
    overall_placeholder_df = create_values_df(
        monthly_df.sparkSession, "period_name", ["all"]
    )
    metrics_df = sum_by_keys(
        union_all([monthly_df, overall_placeholder_df]), ["period_name"], total_names
    ).select(
        "period_name",
        *measures(*measure_names),
        percent(col("b2b_revenue"), col("revenue")).alias("b2b_share_pct")
    )
    target_checks = {
        name: {
            "metric_value": col(name),
            "target": lit(target.value),
            "is_met": target.is_met(col(name)),
        }
        for name, target in TARGETS.items()
    }
    return metrics_df.select("period_name", explode_variants("metric", target_checks))
