"""Store operations reports: deliveries, sales by time of day and inventory."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, struct, when, zeroifnull

from tillmart.functions.features import LOW_STOCK_THRESHOLD
from tillmart.functions.numbers import flag, percent
from tillmart.operators.cleaning import PURCHASE_SORT_COLUMNS
from tillmart.operators.dedupe import distinct_rows
from tillmart.operators.measures import measures, totals
from tillmart.operators.sales import Sales

RECENT_DAYS = 90


def _is_late_delivery_return(return_flag: Column, return_reason: Column) -> Column:
    return (return_flag == "Yes") & (return_reason == "Late Delivery")


def delivery_tier_returns(sales: Sales) -> DataFrame:
    """Compute each delivery tier's share of lines, total returns and late-delivery returns."""
    late_return_rules = {
        "late_return_count": lambda return_flag, return_reason: flag(
            _is_late_delivery_return(return_flag, return_reason)
        ),
        "late_returned_value": lambda return_flag, return_reason, sales_amount: (
            when(_is_late_delivery_return(return_flag, return_reason), sales_amount)
        ),
    }
    total_names = ["line_count", "returned_lines", *late_return_rules]
    # The unpartitioned window sees only one aggregated row per tier.
    total_line_count = F.sum("line_count").over(Window.partitionBy())
    return totals(
        sales.with_columns(**late_return_rules),
        ["delivery_speed_category"],
        total_names,
    ).select(
        "delivery_speed_category",
        "line_count",
        percent(col("line_count"), total_line_count).alias("share_pct"),
        col("returned_lines").alias("return_count"),
        *measures("return_rate_pct"),
        "late_return_count",
        col("late_returned_value").cast("double"),
    )


def weekday_day_part_sales(sales: Sales) -> DataFrame:
    """Aggregate sales by store, weekday and day part, with each group's share of the store's revenue."""
    group_keys = ["store_id", "day_name", "day_part"]
    measure_names = ("line_count", "orders_count", "revenue")
    revenue_share = percent(
        col("revenue"), F.sum("revenue").over(Window.partitionBy("store_id"))
    )
    return totals(sales, group_keys, measure_names).select(
        *group_keys, *measures(*measure_names), revenue_share.alias("store_share_pct")
    )


def low_stock_positions(raw: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Find store-product pairs whose latest stock reading is low, with units sold in the ``recent_days`` up to it.

    Takes raw lines because a median-imputed inventory level is not a real reading. Lines are pre-aggregated by
    day to limit skew: even the hottest store-product key has only one row per day in its window partition.
    """
    stock_keys = ["store_id", "product_id"]
    inventory_level = col("inventory_level")
    lines_df = distinct_rows(
        raw, [*stock_keys, *PURCHASE_SORT_COLUMNS, "inventory_level", "quantity"]
    ).dropna(subset="store_id")

    # Break ties between simultaneous readings by taking the lower inventory level.
    stock_reading = when(
        inventory_level.isNotNull(),
        struct(
            *PURCHASE_SORT_COLUMNS, -inventory_level.cast("bigint"), inventory_level
        ),
    )
    daily_df = lines_df.groupBy(*stock_keys, "order_date").agg(
        F.max(stock_reading).alias("report"), F.sum("quantity").alias("units")
    )
    return (
        daily_df.withColumn(
            "last", F.max("report").over(Window.partitionBy(stock_keys))
        )
        .where(col("last.inventory_level") < LOW_STOCK_THRESHOLD)
        .where(datediff("last.order_date", "order_date").between(0, recent_days - 1))
        .groupBy(
            *stock_keys,
            col("last.inventory_level"),
            col("last.order_date").alias("seen_on"),
        )
        .agg(zeroifnull(F.sum("units")).alias("recent_units"))
    )
