"""Filter bar options, date range presets and period-over-period KPI comparison."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lead,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tillmart.functions.months import format_month_label, format_month
from tillmart.operators.frames import explode_variants, union_all
from tillmart.operators.measures import (
    sum_by_keys,
    get_required_columns,
    build_count_terms,
    measures,
    split_totals,
    unpivot_ids,
    summarize,
    totals,
)
from tillmart.operators.month_ranges import FACETS, MonthSpan
from tillmart.operators.sales import Sales
from tillmart.operators.selection import Selection, until_month
from tillmart.operators.trends import KPI_TOTALS
from tillmart.plans.marts.catalog import MARTS
from tillmart.schema import to_ddl

PRESET_MONTHS = (3, 6, 12)

# Measures that are compared with the previous period.
COMPARISON_KPI_TYPES = {
    "total_revenue": "double",
    "total_profit": "double",
    "total_orders": "bigint",
    "total_customers": "bigint",
}
PREVIOUS_PERIOD_TYPE = f"struct<{to_ddl(COMPARISON_KPI_TYPES)}, range array<string>>"


def build_filter_options(sales: Sales) -> DataFrame:
    """Return the numbered options for the month, category and channel menus."""
    month = col("month")
    options = {
        "month": {
            "facet_value": format_month(month),
            "caption": format_month_label(month),
        }
    } | {
        facet: {"facet_value": col(column), "caption": col(column)}
        for facet, column in FACETS.items()
    }
    facet_window = Window.partitionBy("facet").orderBy("facet_value")
    return (
        sales.occurrences("month", *FACETS.values())
        .distinct()
        .select(explode_variants("facet", options))
        .where("facet_value IS NOT NULL")
        .distinct()
        .select(
            "facet",
            "facet_value",
            row_number().over(facet_window).alias("option_no"),
            "caption",
        )
    )


def build_trailing_presets(sales: Sales) -> DataFrame:
    """Return the month range and KPIs for each "last n months" preset, counting only months with data.

    All presets end at the latest month, so an id is in a preset if and only if its last active month is.
    Attributing each id to that month makes distinct counts additive.
    """
    additive_measures, distinct_measures = split_totals(KPI_TOTALS)
    last_seen = (
        unpivot_ids(
            sales.occurrences("month", *get_required_columns(distinct_measures)),
            ["month"],
            distinct_measures,
        )
        .groupBy("kind", "id")
        .agg(F.max("month").alias("month"))
        .select("month", *build_count_terms(distinct_measures))
    )
    partial_totals = [
        totals(sales, ["month"], additive_measures),
        sum_by_keys(last_seen, ["month"], distinct_measures),
    ]

    # An unpartitioned window is safe here: the input is aggregated to one row per month.
    trailing_window = Window.orderBy(desc("month"))
    trailing_totals = sum_by_keys(
        union_all(partial_totals), ["month"], KPI_TOTALS
    ).select(
        format_month(col("month")).alias("start_month"),
        format_month(F.max("month").over(trailing_window)).alias("end_month"),
        row_number().over(trailing_window).alias("month_count"),
        lead("month").over(trailing_window).isNull().alias("is_full_range"),
        *(F.sum(name).over(trailing_window).alias(name) for name in KPI_TOTALS),
    )
    presets = {str(n): {"wanted": lit(float(n))} for n in PRESET_MONTHS} | {
        "all": {"wanted": lit(float("inf"))}
    }
    return (
        trailing_totals.select("*", explode_variants("preset", presets))
        .where("month_count = wanted OR (is_full_range AND month_count < wanted)")
        .select(
            "preset",
            "start_month",
            "end_month",
            "month_count",
            "is_full_range",
            *measures(*KPI_TOTALS),
        )
    )


def kpis_with_previous(
    sales: Sales, selection: Selection, span: MonthSpan
) -> DataFrame:
    """Return a selection's KPI row with a ``previous`` struct for the preceding period (null if there is none)."""
    kpis = MARTS["kpis"]
    previous_period = selection.preceding(*span)
    if previous_period is None:
        return kpis.rows(sales, selection).withColumn(
            "previous", lit(None).cast(PREVIOUS_PERIOD_TYPE)
        )

    def get_period_measure(name: str, is_previous: bool) -> Column:
        return zeroifnull(
            F.max(when(col("is_previous") == is_previous, col(name)))
        ).alias(name)

    # Aggregate both periods in a single scan.
    combined_sales = sales.where(
        *replace(selection, start=previous_period.start).conditions().values()
    )
    period_kpis = summarize(
        combined_sales.with_columns(is_previous=until_month(previous_period.end)),
        ["is_previous"],
        kpis.measures,
    )
    previous_kpis = struct(
        *(get_period_measure(name, True) for name in COMPARISON_KPI_TYPES),
        lit([previous_period.start, previous_period.end]).alias("range"),
    )
    return period_kpis.agg(
        *(get_period_measure(name, False) for name in kpis.measures),
        previous_kpis.alias("previous"),
    )
