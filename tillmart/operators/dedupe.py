"""Remove exact duplicates and superseded versions of rows.

Most jobs read only a few of a line's 36 columns, but two lines are duplicates only if all 36 match. To avoid
shuffling full rows, the unused columns are replaced with a 128-bit fingerprint. Very large groups of
duplicates are deduplicated map-side first, so they never end up in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, max_by, struct

from tillmart.operators.hot_keys import Census
from tillmart.operators.shuffles import repartition_by_keys, estimate_tasks_for_lines

# This byte never occurs in valid UTF-8, so it is an unambiguous string delimiter.
SEPARATOR_SQL = "string(x'FF')"

FINGERPRINT_COLUMNS = ("_fingerprint_1", "_fingerprint_2")


def row_hash(
    rows: DataFrame, columns: Sequence[str] | None = None, seed: int = 0
) -> Column:
    """Return a 64-bit hash of up to 63 columns (default: all), with a null mask because Spark's hashes skip nulls.

    String columns are concatenated before hashing. Hashing them separately makes the generated code so large
    that the JVM takes many seconds to optimise it, and runs it much more slowly until then.
    """
    dtypes = {
        name: data_type
        for name, data_type in rows.dtypes
        if columns is None or name in columns
    }
    string_columns = [
        f"`{name}`" for name, data_type in dtypes.items() if data_type == "string"
    ]
    other_columns = [
        f"`{name}`" for name, data_type in dtypes.items() if data_type != "string"
    ]
    concat_sql = f"concat_ws({', '.join([SEPARATOR_SQL, *string_columns])})"
    return expr(
        f"xxhash64({', '.join([str(seed), null_mask_sql(list(dtypes)), concat_sql, *other_columns])})"
    )


def null_mask_sql(columns: Sequence[str]) -> str:
    """Build SQL for a bitmask that marks the null columns, starting at the least significant bit."""
    return " | ".join(
        f"if(`{name}` IS NULL, {1 << bit}L, 0L)" for bit, name in enumerate(columns)
    )


def fingerprint(rows: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return two differently seeded hashes. The probability of any collision among 10^12 distinct rows is 10^-15."""
    return (
        [
            row_hash(rows, columns, seed).alias(name)
            for seed, name in enumerate(FINGERPRINT_COLUMNS)
        ]
        if columns
        else []
    )


def distinct_rows(
    rows: DataFrame, columns: Sequence[str], census: Census | None = None
) -> DataFrame:
    """Deduplicate full rows and select ``columns``. Rows that differ only in other columns are all kept.

    Large inputs are repartitioned into bounded-size partitions, so no task hash-aggregates its entire scan.
    Only rows with a hot value in the first column are deduplicated beforehand. ``rows`` is counted and should
    be materialized; pass its ``census`` to avoid recounting.
    """
    census = census or Census(rows)
    other_columns = [name for name in rows.columns if name not in columns]
    dedupe_columns = [*columns, *fingerprint(rows, other_columns)]
    projected = rows.select(dedupe_columns)
    if (num_partitions := estimate_tasks_for_lines(census.row_count)) > 1:
        if hot_values := census.hot_values(rows.columns[0]):
            is_hot = rows[0].isin(hot_values).eqNullSafe(True)
            projected = (
                rows.where(~is_hot)
                .select(dedupe_columns)
                .union(rows.where(is_hot).select(dedupe_columns).distinct())
            )
        projected = repartition_by_keys(projected, projected.columns, num_partitions)
    return projected.dropDuplicates().selectExpr(*columns)


def count_total_and_distinct_rows(rows: DataFrame, **keys: Column) -> DataFrame:
    """Count all rows (``row_count``) and distinct rows (``line_count``), grouped by ``keys``."""
    key_columns = [column.alias(name) for name, column in keys.items()]
    fingerprint_counts = rows.groupBy(
        *key_columns, *fingerprint(rows, rows.columns)
    ).count()
    return fingerprint_counts.groupBy(*keys).agg(
        coalesce(F.sum("count"), lit(0)).alias("row_count"),
        count("*").alias("line_count"),
    )


def latest(
    rows: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``version_columns``."""
    payload = struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(max_by(payload, struct(*version_columns)).alias("_row"))
        .select(*keys, "_row.*")
    )
