"""Customer retention, repeat purchases and rolling activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    first,
    lit,
    sequence,
    when,
)

from tillmart.functions.months import format_month
from tillmart.functions.numbers import percent
from tillmart.operators.frames import union_all
from tillmart.operators.measures import (
    sum_by_keys,
    build_additive_terms,
    measures,
    build_sum_exprs,
    totals,
)
from tillmart.operators.month_ranges import range_index
from tillmart.operators.sales import Sales
from tillmart.sources.workspace import materialize

WINDOW_MONTHS = [3, 6, 12]


def cohort_retention(sales: Sales) -> DataFrame:
    """Compute active customers, retention and revenue by first-purchase month and months since."""
    identified_sales = sales.where(lambda customer_id: customer_id.isNotNull())
    # Pre-aggregate so that even the high-volume counter account has only one row per month.
    customer_months = totals(
        identified_sales, ["customer_id", "calendar_month"], ["revenue"]
    )
    cohort_activity = (
        customer_months.withColumn(
            "cohort", F.min("calendar_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", expr("int(calendar_month - cohort) AS months_since"))
        .agg(count("*").alias("active_customers"), *build_sum_exprs("revenue"))
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort").orderBy("months_since")
    )
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        format_month(col("cohort")).alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_customers",
        percent(col("active_customers"), col("cohort_size")).alias("retention_pct"),
        *measures("revenue"),
    )


def new_versus_repeat(sales: Sales) -> DataFrame:
    """Aggregate sales by year, channel and purchase kind: a customer's first day, repeat or anonymous."""
    first_order_dates = (
        sales.occurrences("customer_id", "order_date")
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("order_date"), lit("first").alias("purchase_kind")
        )
    )
    passthrough_columns = ("order_year", "sales_channel", "order_id", "customer_id")
    lines = sales.lines(
        *passthrough_columns, "order_date", "sales_amount", "profit", "has_discount"
    )
    additive_measures = ("line_count", "discounted_lines", "revenue", "profit")
    output_measures = (
        "orders_count",
        "customers_count",
        "revenue",
        "profit",
        "aov",
        "discount_frequency_pct",
    )
    purchase_kind = when(col("customer_id").isNull(), "unknown").otherwise(
        coalesce("purchase_kind", lit("repeat"))
    )
    keys = ["order_year", "sales_channel", "purchase_kind"]
    # Including the date in the join key avoids skew from the counter account and anonymous lines.
    return (
        lines.join(first_order_dates, ["customer_id", "order_date"], "left")
        .select(
            *passthrough_columns,
            purchase_kind.alias("purchase_kind"),
            *build_additive_terms(*additive_measures),
        )
        .groupBy(keys)
        .agg(
            count_distinct("order_id").alias("orders_count"),
            count_distinct("customer_id").alias("customers_count"),
            *build_sum_exprs(*additive_measures),
        )
        .select(*keys, *measures(*output_measures))
    )


def compute_rolling_activity(sales: Sales) -> DataFrame:
    """Compute trailing 3, 6 and 12-month orders, customers and revenue per calendar month, including empty months."""
    measure_names = ("orders_count", "customers_count", "revenue")
    index = materialize(
        range_index(
            sales.with_columns(month=sales.rules["calendar_month"]), measure_names
        ),
        "range-index",
    )
    window_lengths = explode(lit(WINDOW_MONTHS))

    # To avoid double counting, a visit counts only in windows that do not also contain the previous visit.
    visits = (
        index.withColumn("window_months", window_lengths)
        .withColumn("end", expr("explode(sequence(month, month + window_months - 1))"))
        .where("previous_month IS NULL OR previous_month <= end - window_months")
    )
    calendar = (
        index.select(explode(sequence(F.min("month"), F.max("month"))).alias("end"))
        .withColumn("window_months", window_lengths)
        .withColumn("in_calendar", lit(1))
    )
    window_totals = sum_by_keys(
        union_all([visits, calendar]),
        ["end", "window_months"],
        [*measure_names, "in_calendar"],
    )
    end_month = format_month(col("end")).alias("end_month")
    return window_totals.where("in_calendar = 1").select(
        end_month, "window_months", *measures(*measure_names)
    )
