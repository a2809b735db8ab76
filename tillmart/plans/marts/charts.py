"""Chart-specific views of the marts, and mart reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    format_string,
    lag,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillmart.functions.features import AGE_GROUPS, UNKNOWN_BUCKET
from tillmart.functions.labels import map_lookup
from tillmart.functions.months import format_month
from tillmart.operators.frames import create_values_df, union_all
from tillmart.operators.groupings import Grouping, aggregate_groupings
from tillmart.operators.measures import (
    sum_by_keys,
    summarize,
    totals,
    get_required_totals,
    with_share,
)
from tillmart.operators.sales import Sales
from tillmart.operators.trends import KPI_TOTALS, TREND_COLUMNS, compute_trends
from tillmart.plans.marts.catalog import MARTS, build_marts

GENDER_COLUMNS = {
    "Female": "female",
    "Male": "male",
    "Non-binary": "non_binary",
    "Unspecified": "unspecified",
}
OTHER_GENDERS_COLUMN = "other_labels"

# Maps each pie chart mart to the measure that sizes its slices.
PIE_CHART_MEASURES = {
    "channels": "revenue",
    "payments": "transaction_count",
    "return_reasons": "return_count",
}

# Maps each reconciled KPI to its column names in the other marts.
RECONCILED_MEASURES = {
    "total_revenue": ("revenue",),
    "total_orders": ("orders_count",),
    "total_customers": ("customers_count", "customer_count"),
}


def compute_month_over_month(sales: Sales) -> DataFrame:
    """Compare each month's KPIs with those of the most recent earlier month that has sales."""
    # An unpartitioned window is safe here: there is only one aggregated row per month.
    month_window = Window.orderBy("month")
    monthly_df = totals(sales, ["month"], KPI_TOTALS).withColumns(
        {
            "year_month": format_month(col("month")),
            "earlier": lag(struct(*KPI_TOTALS)).over(month_window),
            "is_latest": lead("month").over(month_window).isNull(),
        }
    )
    trends_df = compute_trends(
        monthly_df, ["year_month", "is_latest"], lambda total: col(f"earlier.{total}")
    )
    return trends_df.select("year_month", "metric", *TREND_COLUMNS, "is_latest")


def build_sparklines(sales: Sales) -> DataFrame:
    """Return a chronological monthly series for each KPI, omitting series with fewer than two months."""
    monthly_df = summarize(sales, ["month"], KPI_TOTALS).unpivot(
        "month", list(KPI_TOTALS), "metric", "point"
    )
    series_df = monthly_df.groupBy("metric").agg(
        format_month(F.min("month")).alias("first_month"),
        format_month(F.max("month")).alias("last_month"),
        sort_array(collect_list(struct("month", "point")))["point"].alias("points"),
    )
    return series_df.where(size("points") >= 2)


def top_regions(sales: Sales, limit: int = 10) -> DataFrame:
    """Return the top regions by revenue, with a rank and chart label."""
    sort_columns = [desc("revenue"), "country", "region"]
    top_regions_df = (
        summarize(sales, ["country", "region"], ["revenue"])
        .orderBy(sort_columns)
        .limit(limit)
    )
    return top_regions_df.select(
        row_number().over(Window.orderBy(sort_columns)).alias("revenue_rank"),
        "country",
        "region",
        format_string("%s — %s", "country", "region").alias("chart_label"),
        "revenue",
    )


def pivot_demographics(sales: Sales) -> DataFrame:
    """Pivot revenue to one row per age group, youngest first, and one column per gender."""
    gender_columns = [*GENDER_COLUMNS.values(), OTHER_GENDERS_COLUMN]
    pivoted_df = (
        totals(sales, ["age_group", "customer_gender"], ["revenue"])
        .withColumn(
            "gender",
            coalesce(
                map_lookup(col("customer_gender"), GENDER_COLUMNS),
                lit(OTHER_GENDERS_COLUMN),
            ),
        )
        .groupBy("age_group")
        .pivot("gender", gender_columns)
        .sum("revenue")
    )
    age_window = Window.orderBy(
        array_position(lit([*AGE_GROUPS, UNKNOWN_BUCKET]), col("age_group"))
    )
    return pivoted_df.select(
        "age_group",
        row_number().over(age_window).alias("row_no"),
        *(zeroifnull(name).cast("double").alias(name) for name in gender_columns),
    )


def compute_pie_slices(sales: Sales) -> DataFrame:
    """Compute each slice's share of its chart's total, so shares sum to 100 even with split payments."""
    groupings = {
        name: Grouping(MARTS[name].keys, MARTS[name].conditions)
        for name in PIE_CHART_MEASURES
    }
    aggregates = aggregate_groupings(
        sales,
        {
            groupings[name]: get_required_totals([measure])
            for name, measure in PIE_CHART_MEASURES.items()
        },
    )

    def select_slices(name: str) -> DataFrame:
        label, measure = aggregates[groupings[name]].columns
        return aggregates[groupings[name]].selectExpr(
            f"'{name}' AS chart", f"{label} AS label", f"{measure} AS slice_value"
        )

    slices_df = with_share(
        union_all(map(select_slices, PIE_CHART_MEASURES)), "chart", "slice_value"
    )
    return slices_df.withColumn("slice_value", col("slice_value").cast("double"))


def reconcile_marts(sales: Sales) -> DataFrame:
    """Reconcile the totals of each mart's published rows against the KPI mart.

    Revenue must match to the cent. Order and customer totals can exceed the KPIs, because an order or customer
    is counted once in every group it appears in.
    """
    mart_names = [
        name
        for name, mart in MARTS.items()
        if "revenue" in mart.measures and not mart.top
    ]
    marts = build_marts(sales, ["kpis", *mart_names])
    kpi_by_measure = {
        name: kpi for kpi, names in RECONCILED_MEASURES.items() for name in names
    }

    def select_measures(mart: str) -> DataFrame:
        measures = (name for name in MARTS[mart].measures if name in kpi_by_measure)
        decimal_exprs = (
            f"CAST({name} AS decimal(28,2)) AS {kpi_by_measure[name]}"
            for name in measures
        )
        return marts[mart].selectExpr(
            f"'{mart}' AS mart", "1 AS record_count", *decimal_exprs
        )

    def diff_from_kpi(kpi: str) -> Column:
        applicable_marts = [
            mart
            for mart in mart_names
            if set(RECONCILED_MEASURES[kpi]).intersection(MARTS[mart].measures)
        ]
        return when(
            col("mart").isin(applicable_marts),
            expr(f"{kpi} - CAST(headline.{kpi} AS decimal(28,2))"),
        )

    mart_placeholders_df = create_values_df(
        sales.table.sparkSession, "mart", mart_names
    )
    totals_df = sum_by_keys(
        union_all([*map(select_measures, mart_names), mart_placeholders_df]),
        ["mart"],
        ["record_count", *RECONCILED_MEASURES],
    )
    return totals_df.withColumn(
        "headline", marts["kpis"].select(struct(*RECONCILED_MEASURES)).scalar()
    ).select(
        "mart",
        "record_count",
        col("total_revenue").cast("double").alias("revenue_sum"),
        diff_from_kpi("total_revenue").cast("double").alias("revenue_gap"),
        diff_from_kpi("total_orders").cast("bigint").alias("orders_excess"),
        diff_from_kpi("total_customers").cast("bigint").alias("customers_excess"),
    )
