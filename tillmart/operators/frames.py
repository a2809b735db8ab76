"""Small helpers for combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_values_df(
    spark: SparkSession, column_name: str, values: Iterable
) -> DataFrame:
    """Create a DataFrame with one row per value, so a report keeps its fixed rows even where there is no data."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column_name)
    )


def explode_variants(
    key_col: str, variants: Mapping[object, Mapping[str, Column]]
) -> Column:
    """Build a generator expression that emits one row per variant: its key as ``key_col``, then its columns."""
    return inline(
        array(
            *(
                struct(
                    lit(key).alias(key_col),
                    *(column.alias(field) for field, column in columns.items()),
                )
                for key, columns in variants.items()
            )
        )
    )


def with_optimizer_barrier(column: Column) -> Column:
    """Wrap a column in a generator to stop Spark from inlining an expensive expression into downstream operators."""
    return explode(array(column))


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Split whole-stage codegen without changing partitions, keeping generated methods small enough to JIT-compile."""
    return df.coalesce(2**31 - 1)


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )
