"""Approximate KPIs from stored bounded-size sketches, without rescanning the transaction lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
    zeroifnull,
)

from tillmart.operators.measures import build_additive_terms, build_sum_exprs
from tillmart.operators.month_ranges import (
    FACETS,
    RANGE_KEYS,
    join_by_range,
    join_ranges_to_months,
    explode_filter_values,
    month_span,
)
from tillmart.operators.sales import Sales
from tillmart.plans.requests.routing import accepted

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14

EXACT_TOTALS = ("line_count", "revenue")
SKETCH_ID_COLUMNS = {"orders": "order_id", "customers": "customer_id"}


def build_sketch_summaries(sales: Sales) -> DataFrame:
    """Compute exact line counts and revenue, plus order and customer HLL sketches, per month, category and channel."""
    group_keys = ["month", *FACETS.values()]
    # Hash the ids first, because HLL sketches ignore empty strings.
    hashed_ids = (
        when(col(column).isNotNull(), xxhash64(column)).alias(name)
        for name, column in SKETCH_ID_COLUMNS.items()
    )
    return (
        sales.lines(*group_keys, "sales_amount", *SKETCH_ID_COLUMNS.values())
        .select(*group_keys, *build_additive_terms(*EXACT_TOTALS), *hashed_ids)
        .groupBy(group_keys)
        .agg(
            *build_sum_exprs(*EXACT_TOTALS),
            *(
                hll_sketch_agg(name, SKETCH_BITS).alias(name)
                for name in SKETCH_ID_COLUMNS
            ),
        )
    )


def estimate_kpis(requests_df: DataFrame, summaries_df: DataFrame) -> DataFrame:
    """Return the exact line count and revenue, and approximate distinct orders and customers, for each KPI request."""

    def merge_summaries(df: DataFrame, group_keys: list[str]) -> DataFrame:
        return df.groupBy(group_keys).agg(
            *build_sum_exprs(*EXACT_TOTALS),
            *(hll_union_agg(name).alias(name) for name in SKETCH_ID_COLUMNS),
        )

    # Pre-aggregate by filter combination, so a request needs one sketch union per month rather than per summary row.
    exploded_df = summaries_df
    for facet in FACETS:
        exploded_df = exploded_df.withColumn(facet, explode_filter_values(facet))
    monthly_df = merge_summaries(exploded_df, [*FACETS, "month"])

    def estimate_range_totals(ranges_df: DataFrame) -> DataFrame:
        merged_df = merge_summaries(
            join_ranges_to_months(ranges_df, monthly_df, list(FACETS)), list(RANGE_KEYS)
        )
        return merged_df.withColumns(
            {name: hll_sketch_estimate(name) for name in SKETCH_ID_COLUMNS}
        )

    return join_by_range(
        accepted(requests_df, "kpis"),
        month_span(summaries_df),
        list(FACETS),
        estimate_range_totals,
        "left",
    ).select(
        "request_id",
        zeroifnull("line_count").alias("line_count"),
        zeroifnull("revenue").cast("double").alias("total_revenue"),
        *(zeroifnull(name).alias(f"{name}_estimate") for name in SKETCH_ID_COLUMNS),
    )
