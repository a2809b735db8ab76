"""Label mappings and alias-based spelling corrections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lower, max_by, trim

from tillmart.functions.labels import mart_payment_label
from tillmart.operators.cleaning import impute_missing_values, standardize_label_columns
from tillmart.operators.dedupe import count_total_and_distinct_rows

ALIASED_COLUMNS = (
    "order_status",
    "customer_gender",
    "region",
    "sales_channel",
    "shipping_method",
)


def map_payment_spellings(raw: DataFrame) -> DataFrame:
    """Map each raw payment label to its clean and mart labels. Rules run once per distinct label, not per line."""
    label_counts = count_total_and_distinct_rows(raw, raw_label=col("payment_method"))
    cleaned = standardize_label_columns(
        impute_missing_values(
            label_counts.withColumn("payment_method", col("raw_label"))
        )
    )
    label = col("payment_method")
    return cleaned.select(
        "raw_label",
        label.alias("clean_label"),
        mart_payment_label(label).alias("mart_label"),
        "line_count",
    )


def apply_aliases(
    lines: DataFrame, aliases: DataFrame, columns: Sequence[str] = ALIASED_COLUMNS
) -> DataFrame:
    """Replace each label with its latest alias, ignoring case and leading or trailing spaces.

    Aliases are not applied recursively. No broadcast hint is used, since Spark automatically broadcasts the
    alias table as long as its file is small.
    """

    def normalize_label(name: str) -> Column:
        return lower(trim(name))

    latest_aliases = (
        aliases.dropna(subset=["raw_label", "clean_label"])
        .groupBy("column_name", normalize_label("raw_label").alias("_spelling"))
        .agg(max_by("clean_label", "alias_id").alias("_alias"))
    )
    for name in columns:
        column_aliases = latest_aliases.where(col("column_name") == name).drop(
            "column_name"
        )
        joined = lines.join(
            column_aliases, normalize_label(name) == col("_spelling"), "left"
        )
        lines = joined.withColumn(name, coalesce("_alias", name)).drop(
            "_spelling", "_alias"
        )
    return lines
