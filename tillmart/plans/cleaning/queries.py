"""Queries for the clean table and each cleaning step. Each returns one row per distinct raw line unless noted."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.functions.features import (
    BUCKET_FEATURES,
    CALENDAR_FEATURES,
    FINANCIAL_FEATURES,
)
from tillmart.functions.labels import PLACEHOLDERS, STANDARD_LABEL_RULES
from tillmart.operators.cleaning import (
    MEDIAN_IMPUTED_COLUMNS,
    SEQUENCE_FEATURES,
    clean_lines,
    impute_missing_values,
    compute_fills_from_raw,
    cast_sequence_to_int,
)
from tillmart.operators.dedupe import distinct_rows
from tillmart.plans.cleaning.spellings import (
    ALIASED_COLUMNS,
    apply_aliases,
    map_payment_spellings,
)
from tillmart.plans.inputs import read_sales
from tillmart.plans.warehouse import Warehouse
from tillmart.sources.tables import read_lines, read_table


def clean_table_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the clean table from the full history and return the stored result."""
    warehouse = Warehouse.at(spark, output_dir)
    warehouse.rebuild_clean_table(read_lines(spark, data_dir))
    return cast_sequence_to_int(warehouse.clean_table())


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the four medians used to impute missing values."""
    return compute_fills_from_raw(read_lines(spark, data_dir)).select("fills.*")


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten columns imputed with placeholders or medians, with no other cleaning applied."""
    return impute_missing_values(
        distinct_rows(
            read_lines(spark, data_dir),
            ["transaction_id", *PLACEHOLDERS, *MEDIAN_IMPUTED_COLUMNS],
        )
    )


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six label columns, standardized as in the clean table."""
    return clean_lines(
        read_lines(spark, data_dir), ["transaction_id", *STANDARD_LABEL_RULES]
    )


def payment_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw payment label with its clean label and its category in the payments chart."""
    return map_payment_spellings(read_lines(spark, data_dir))


def label_alias_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct raw labels using the manually maintained ``label_aliases`` table, which can change without a release."""
    lines = distinct_rows(
        read_lines(spark, data_dir), ["transaction_id", *ALIASED_COLUMNS]
    )
    return apply_aliases(lines, read_table(spark, data_dir, "label_aliases"))


def financial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earnings, unit cost and discount features for each line."""
    return clean_lines(
        read_lines(spark, data_dir), ["transaction_id", *FINANCIAL_FEATURES]
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and time-of-day features for each line."""
    return read_sales(spark, data_dir).lines(
        "transaction_id", *CALENDAR_FEATURES, "year_month"
    )


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's sequence number in its customer's history, along with a first-purchase flag."""
    sequence_col, is_first_col = SEQUENCE_FEATURES
    columns = [
        "customer_id",
        sequence_col,
        "transaction_id",
        "order_date",
        "order_time",
        is_first_col,
    ]
    return cast_sequence_to_int(clean_lines(read_lines(spark, data_dir), columns))


def bucket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buckets that marts group by: age, return, delivery speed, stock and rating."""
    return clean_lines(
        read_lines(spark, data_dir), ["transaction_id", *BUCKET_FEATURES]
    )
