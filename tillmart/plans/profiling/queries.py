"""Profiling and data quality queries on the raw transaction lines."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.functions.labels import STANDARD_LABEL_RULES
from tillmart.plans.profiling import audits, profile, sketches
from tillmart.sources.tables import read_lines


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw table's rows, columns and exact duplicates."""
    return profile.Census.of(read_lines(spark, data_dir)).shape()


def profile_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic ten-row preview of the raw table."""
    return profile.get_first_rows(read_lines(spark, data_dir))


def profile_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the nulls in each column before and after imputation."""
    return profile.Census.of(read_lines(spark, data_dir)).missing_values()


def profile_label_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values in the label columns to show which need a normalization rule."""
    return profile.Census.of(
        read_lines(spark, data_dir), list(STANDARD_LABEL_RULES)
    ).label_frequencies()


def profile_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distributions of the median-imputed columns to show whether the median is a suitable fill value."""
    return profile.numeric_summary(read_lines(spark, data_dir))


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction ids. Ids whose rows differ remain duplicated after cleaning."""
    return audits.repeated_transactions(read_lines(spark, data_dir))


def consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that fail each of eight consistency checks."""
    return audits.check_consistency(read_lines(spark, data_dir))


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of six numeric columns with a rank error of at most 0.1%."""
    return sketches.estimate_quantiles(read_lines(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot customer, product and store keys that would skew a join or window."""
    return sketches.find_frequent_keys(read_lines(spark, data_dir))
