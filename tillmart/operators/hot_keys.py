"""Detect hot keys, which have too many rows for one task, and handle the resulting join skew."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from tillmart.sources.workspace import materialize

HOT_ROWS = 100_000
# The equivalent threshold for wide rows that contain a whole document.
WIDE_ROW_HOT_KEY_THRESHOLD = 10_000
MAX_HOT_KEYS = 2**16

# Expected number of sampled rows for a value at the hot-key threshold.
SAMPLES_PER_HOT_VALUE = 16


def hot_keys(counts: DataFrame, total_rows: int) -> DataFrame | None:
    """Return the hot keys of a (key, row count) DataFrame with a broadcast hint, or ``None`` if there are none.

    A hot key has more than ``HOT_ROWS`` rows and more than ``1 / MAX_HOT_KEYS`` of all rows, which bounds the result size.
    """
    key_col, count_col = counts.columns
    hot_keys_df = materialize(
        counts.where(col(count_col) > max(HOT_ROWS, total_rows // MAX_HOT_KEYS)).select(
            key_col
        ),
        "hot-keys",
    )
    return None if hot_keys_df.isEmpty() else broadcast(hot_keys_df)


def sample_hot_values(df: DataFrame, columns: Sequence[str], total_rows: int) -> list:
    """Estimate the hot values across ``columns`` from a sample, returning at most about ``MAX_HOT_KEYS`` per column."""
    hot_rows = max(HOT_ROWS, total_rows // MAX_HOT_KEYS)
    fraction = min(1.0, SAMPLES_PER_HOT_VALUE / hot_rows)
    sampled_values = (
        df.select(*columns)
        .sample(fraction, seed=0)
        .select(explode(array(*columns)).alias("value"))
    )
    counts = sampled_values.dropna().groupBy("value").count()
    return sorted(
        value
        for value, _ in counts.where(col("count") >= fraction * hot_rows).collect()
    )


class Census:
    """Lazily computed, cached table statistics (row count and hot values), used only for load balancing."""

    def __init__(self, table: DataFrame) -> None:
        self._table = table
        self._hot_values: dict[tuple[str, ...], list] = {}

    @cached_property
    def row_count(self) -> int:
        return self._table.count()

    def hot_values(self, *columns: str) -> list:
        if columns not in self._hot_values:
            self._hot_values[columns] = sample_hot_values(
                self._table, columns, self.row_count
            )
        return self._hot_values[columns]


def salted_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    output_col: str,
    hot_rows: int = HOT_ROWS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add or replace the struct ``output_col`` with the matching row of ``lookup_df``, or null if there is no match.

    ``join_key`` is matched against the first column of ``lookup_df``, which has one row per key and should be
    materialized so that Spark broadcasts it if it is small. Otherwise, salting spreads a key with more than
    ``hot_rows`` rows across several tasks, each with its own replica of the lookup row. The keys are counted
    first, unless ``counts`` already provides (key, row count).
    """
    prefix = "_" * (1 + max(map(len, [output_col, *df.columns])))
    (
        hot_key_col,
        salt_count_col,
        salt_col,
        lookup_key_col,
        lookup_salt_col,
        lookup_row_col,
    ) = (f"{prefix}{index}" for index in range(6))
    lookup_rows = lookup_df.select(
        lookup_df[0].alias(lookup_key_col), struct("*").alias(lookup_row_col)
    )
    join_condition = join_key == col(lookup_key_col)

    counts = (
        df.groupBy(join_key.alias("key")).count()
        if counts is None
        else counts.toDF("key", "count")
    )
    if (salt_counts := _compute_salt_counts(counts, hot_rows)) is not None:
        salt_counts = broadcast(salt_counts.toDF(hot_key_col, salt_count_col))
        num_salts = coalesce(salt_count_col, lit(1))
        replicated = lookup_rows.join(
            salt_counts, col(lookup_key_col) == col(hot_key_col), "left"
        )
        replicated = replicated.select(
            lookup_key_col,
            lookup_row_col,
            explode(sequence(lit(0), num_salts - 1)).alias(lookup_salt_col),
        )
        lookup_rows = materialize(replicated, "salted")
        # Salting by partition ID splits even identical rows, and is stable across task retries.
        df = df.join(
            salt_counts, join_key.eqNullSafe(col(hot_key_col)), "left"
        ).withColumn(salt_col, spark_partition_id() % num_salts)
        df = df.drop(hot_key_col, salt_count_col)
        join_condition &= col(salt_col) == col(lookup_salt_col)
    return (
        df.join(lookup_rows, join_condition, "left")
        .withColumn(output_col, col(lookup_row_col))
        .drop(salt_col, lookup_key_col, lookup_salt_col, lookup_row_col)
    )


def _compute_salt_counts(counts: DataFrame, hot_rows: int) -> DataFrame | None:
    """Return the number of salts for each hot ``key``, including null, or ``None`` if no key is hot.

    At most ``MAX_HOT_KEYS`` are returned. Keys beyond that limit have under ``1 / MAX_HOT_KEYS`` of the rows each,
    and are joined unsalted.
    """
    top_keys = (
        counts.where(col("count") > hot_rows).orderBy(desc("count")).limit(MAX_HOT_KEYS)
    )
    salt_counts = materialize(
        top_keys.select("key", ceil(col("count") / hot_rows).alias("salts")), "hot-keys"
    )
    return None if salt_counts.isEmpty() else salt_counts
