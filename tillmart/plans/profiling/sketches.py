"""Approximate data profiling with bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    spark_partition_id,
)

from tillmart.functions.numbers import known
from tillmart.operators.cleaning import MEDIAN_IMPUTED_COLUMNS
from tillmart.operators.dedupe import distinct_rows
from tillmart.operators.frames import explode_variants

QUANTILE_COLUMNS = (*MEDIAN_IMPUTED_COLUMNS, "sales_amount", "profit")
PERCENTILES = [25, 50, 75, 95, 99]

# The relative rank error of an estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000

KEY_COLUMNS = ("customer_id", "product_id", "store_id")

# Tracking this many keys keeps the count error below 0.025% of the rows, so a 0.45% threshold finds
# every key with at least 0.5% of the rows and none with less than 0.4%.
MAX_TRACKED_KEYS = 10_000
MIN_FREQUENT_SHARE = 0.0045

# Per-partition sketches are first merged into this many groups, so that no single task has to read them all.
NUM_MERGE_GROUPS = 256


def estimate_quantiles(
    raw: DataFrame, columns: Sequence[str] = QUANTILE_COLUMNS
) -> DataFrame:
    """Estimate the ``PERCENTILES`` of each column over the deduplicated lines."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    value_exprs = {name: known(col(name).cast("double")) for name in columns}
    agg_exprs = {
        name: {
            "value_count": count(value),
            "estimates": percentile_approx(value, fractions, QUANTILE_ACCURACY),
        }
        for name, value in value_exprs.items()
    }
    return (
        distinct_rows(raw, columns)
        .select(explode_variants("column_name", agg_exprs))
        .select("*", posexplode(lit(PERCENTILES)).alias("position", "percent_point"))
        .select(
            "column_name",
            "percent_point",
            "value_count",
            get("estimates", "position").alias("estimate"),
        )
    )


def find_frequent_keys(
    raw: DataFrame,
    columns: Sequence[str] = KEY_COLUMNS,
    min_share: float = MIN_FREQUENT_SHARE,
) -> DataFrame:
    """Find keys whose estimated share of rows is at least ``min_share``, in one scan and without shuffling by key."""
    partial_sketches_df = raw.groupBy(pmod(spark_partition_id(), NUM_MERGE_GROUPS)).agg(
        count("*").alias("row_count"),
        *(
            expr(f"approx_top_k_accumulate({name}, {MAX_TRACKED_KEYS})").alias(name)
            for name in columns
        ),
    )
    merge_sql = {
        name: f"approx_top_k_combine({name}, {MAX_TRACKED_KEYS})" for name in columns
    }
    top_k_exprs = {
        name: {
            "leaders": expr(
                f"approx_top_k_estimate({merge_sql[name]}, {MAX_TRACKED_KEYS})"
            )
        }
        for name in columns
    }
    # Merging sketches fails on empty input. Grouping by a constant leaves an empty table with no group to merge.
    return (
        partial_sketches_df.groupBy(lit(True))
        .agg(
            explode_variants("column_name", top_k_exprs),
            F.sum("row_count").alias("row_count"),
        )
        .select("column_name", "row_count", inline("leaders"))
        .where(col("item").isNotNull() & (col("count") >= col("row_count") * min_share))
        .selectExpr("column_name", "item AS key_value", "count AS row_estimate")
    )
