"""Exact data profiling for the raw transaction lines."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    kurtosis,
    lit,
    row_number,
    skewness,
    stddev_samp,
    when,
)

from tillmart.functions.labels import PLACEHOLDERS
from tillmart.operators.cleaning import MEDIAN_IMPUTED_COLUMNS
from tillmart.operators.dedupe import (
    count_total_and_distinct_rows,
    null_mask_sql,
    row_hash,
)
from tillmart.operators.frames import create_values_df
from tillmart.operators.measures import sum_by_keys
from tillmart.operators.quantiles import unpivot_valid_values, compute_percentiles
from tillmart.operators.ranking import with_running_sums
from tillmart.schema import LINE_COLUMNS, LINE_TYPES
from tillmart.sources.workspace import materialize

COUNT_COLUMNS = ["row_count", "line_count"]


@dataclass(frozen=True)
class Census:
    """Total and distinct raw row counts, grouped by null bitmask and the ``labels`` columns.

    The counts take one scan and one shuffle of narrow rows, and all three profiles below are derived from them.
    """

    counts: DataFrame
    labels: Sequence[str]

    @classmethod
    def of(cls, raw: DataFrame, labels: Sequence[str] = ()) -> "Census":
        validity_flags = {
            f"knows_{name}": expr(f"{name} IS NOT NULL AND NOT isnan({name})")
            for name in MEDIAN_IMPUTED_COLUMNS
        }
        label_cols = {name: col(name) for name in labels}
        return cls(
            count_total_and_distinct_rows(
                raw,
                nulls=expr(null_mask_sql(LINE_COLUMNS)),
                **validity_flags,
                **label_cols,
            ),
            labels,
        )

    def stored(self) -> "Census":
        """Return a copy with the counts materialized, so that multiple profiles can reuse them."""
        return replace(self, counts=materialize(self.counts, "census"))

    def shape(self) -> DataFrame:
        """Return a single row with the row, column, distinct row and duplicate counts."""
        return sum_by_keys(self.counts, [], COUNT_COLUMNS).selectExpr(
            "row_count",
            f"{len(LINE_COLUMNS)} AS column_count",
            "line_count AS distinct_rows",
            "row_count - line_count AS duplicate_count",
        )

    def missing_values(self) -> DataFrame:
        """Return each column's type, raw null count, and null percentage of distinct rows before and after imputation.

        Imputation leaves nulls only when a column has no median, so there is no need to build the imputed table.
        """

        def build_null_stats_sql(bit: int, name: str) -> str:
            is_filled = (
                f"any(knows_{name})"
                if name in MEDIAN_IMPUTED_COLUMNS
                else name in PLACEHOLDERS
            )
            return f"""struct(
                '{name}' AS column_name, {bit + 1} AS column_no, '{LINE_TYPES[name]}' AS data_type,
                coalesce(sum(row_count * bit_get(nulls, {bit})), 0) AS raw_nulls,
                coalesce(100 * sum(line_count * bit_get(nulls, {bit})) / sum(line_count), 0) AS null_pct,
                {is_filled} AS is_filled)"""

        stats_sql = ", ".join(
            build_null_stats_sql(bit, name) for bit, name in enumerate(LINE_COLUMNS)
        )
        return (
            self.counts.selectExpr(f"inline(array({stats_sql}))")
            .withColumn("filled_null_pct", expr("if(is_filled, 0, null_pct)"))
            .drop("is_filled")
        )

    def label_frequencies(self) -> DataFrame:
        """Return total and distinct row counts for each raw label value, ranked by frequency within its column."""
        unpivoted_df = self.counts.unpivot(
            COUNT_COLUMNS, list(self.labels), "column_name", "raw_label"
        )
        counts_df = materialize(
            sum_by_keys(unpivoted_df, ["column_name", "raw_label"], COUNT_COLUMNS),
            "labels",
        )
        sort_keys = [-col("row_count"), col("raw_label")]
        ranked_df = with_running_sums(
            counts_df, ["column_name"], sort_keys, {"frequency_rank": lit(1)}
        )
        return ranked_df.withColumn("frequency_rank", col("frequency_rank").cast("int"))


def get_first_rows(raw: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the ``num_rows`` rows with the smallest transaction ids, with row numbers.

    The cutoff id is computed from the id column alone. Pushing it down as a filter then lets the scan skip the
    other columns in nearly all row groups.
    """
    (cutoff_id,) = (
        raw.orderBy("transaction_id")
        .limit(num_rows)
        .agg(F.max("transaction_id"))
        .first()
    )
    sort_keys = ["transaction_id", row_hash(raw)]
    first_rows_df = (
        raw.where(col("transaction_id") <= lit(cutoff_id))
        .orderBy(sort_keys)
        .limit(num_rows)
    )
    return first_rows_df.select(
        row_number().over(Window.orderBy(sort_keys)).alias("row_no"), "*"
    )


def numeric_summary(
    raw: DataFrame, columns: Sequence[str] = MEDIAN_IMPUTED_COLUMNS
) -> DataFrame:
    """Summarize each column's non-missing values: count, mean, stddev, range, exact quartiles, skewness, excess kurtosis."""
    has_variance = F.min("value") < F.max("value")
    stats_df = (
        unpivot_valid_values(raw, columns)
        .groupBy("column_name")
        .agg(
            count("*").alias("value_count"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("stddev_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            when(has_variance, skewness("value")).alias("skewness"),
            when(has_variance, kurtosis("value")).alias("kurtosis"),
        )
    )
    return (
        create_values_df(raw.sparkSession, "column_name", columns)
        .join(
            stats_df.join(
                compute_percentiles(raw, columns, (25, 50, 75)), "column_name"
            ),
            "column_name",
            "left",
        )
        .selectExpr(
            "column_name",
            "coalesce(value_count, 0) AS value_count",
            *(
                "mean_value",
                "stddev_value",
                "min_value",
                "p25",
                "p50",
                "p75",
                "max_value",
                "skewness",
                "kurtosis",
            ),
        )
    )
