"""Exact medians and quantiles by distributed selection.

Spark's ``median`` collects all distinct values of a column in one task. This module instead builds a histogram,
aggregates it into buckets about 0.01% wide, and subdivides the buckets that contain a target rank into slices.
Only the target slices are sorted. However dense the values are, a slice spans at most about a million distinct doubles.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

# Buckets per factor of e. All amounts fit in fewer than 500,000 buckets, and all doubles in 24 million.
BUCKET_RESOLUTION = 8192
SLICES_PER_BUCKET = 2**20
# Lower bound on the natural logarithm of any positive double.
MIN_LOG_VALUE = -746


def unpivot_valid_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the numeric columns into ``column_name`` and ``value``, dropping nulls and NaNs."""
    numeric_df = df.selectExpr(*(f"double({name}) AS {name}" for name in columns))
    return numeric_df.unpivot([], list(columns), "column_name", "value").where(
        "value IS NOT NULL AND NOT isnan(value)"
    )


def compute_order_statistics(
    df: DataFrame, columns: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Return one row per ``column_name`` that has values, with the value at each of the named ``ranks``.

    A rank is a 1-based position in the sorted values, given as a SQL expression over the value count ``total``.
    """
    log_position = f"signum(value) * (ln(abs(value)) - ({MIN_LOG_VALUE})) * {BUCKET_RESOLUTION * SLICES_PER_BUCKET}"
    # Make the keys non-nullable so that the joins infer no null filter and all join sides reuse one histogram.
    histogram_df = (
        unpivot_valid_values(df, columns)
        .groupBy("column_name", "value")
        .count()
        .selectExpr("*", f"zeroifnull(floor({log_position})) AS slice")
        .selectExpr("*", f"zeroifnull(slice div {SLICES_PER_BUCKET}) AS bucket")
    )
    rank_conditions = {
        name: f"(below < {rank} AND {rank} <= below + count)"
        for name, rank in ranks.items()
    }
    has_target_rank = " OR ".join(rank_conditions.values())

    def count_preceding(order_col: str, *partition_cols: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy("column_name", *partition_cols).orderBy(order_col)
        ) - col("count")

    # The last step for buckets, slices and values each runs in one task. A broadcast holds one row per column and rank.
    buckets_df = (
        histogram_df.groupBy("column_name", "bucket")
        .agg(F.sum("count").alias("count"))
        .coalesce(1)
        .withColumns(
            {
                "below": count_preceding("bucket"),
                "total": expr("sum(count) OVER (PARTITION BY column_name)"),
            }
        )
    )
    slices_df = (
        histogram_df.join(
            broadcast(buckets_df.where(has_target_rank).drop("count")),
            ["column_name", "bucket"],
        )
        .groupBy("column_name", "bucket", "slice", "below", "total")
        .agg(F.sum("count").alias("count"))
        .coalesce(1)
        .withColumn("below", col("below") + count_preceding("slice", "bucket"))
    )
    return (
        histogram_df.join(
            broadcast(slices_df.where(has_target_rank).drop("count")),
            ["column_name", "bucket", "slice"],
        )
        .repartition(1)
        .withColumn("below", col("below") + count_preceding("value", "slice"))
        .groupBy("column_name")
        .agg(
            *(
                expr(f"max(value) FILTER (WHERE {condition}) AS {name}")
                for name, condition in rank_conditions.items()
            )
        )
    )


def compute_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Iterable[int]
) -> DataFrame:
    """Return ``p25`` etc. per ``column_name``: the smallest value with that percentage of values at or below it."""
    return compute_order_statistics(
        df, columns, {f"p{pct}": f"(total * {pct} + 99) div 100" for pct in percentiles}
    )


def medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with each column's median as a double: the mean of the two middle values, or null if empty."""
    middle_df = compute_order_statistics(
        df, columns, {"low": "(total + 1) div 2", "high": "(total + 2) div 2"}
    )
    return middle_df.selectExpr(
        *(
            f"max((low + high) / 2) FILTER (WHERE column_name = '{name}') AS {name}"
            for name in columns
        )
    )
