"""Jobs that process the CSV exports in the ``transaction_csv`` table, stored as one row per CSV line."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators.cleaning import cast_sequence_to_int
from tillmart.plans.ingest.refresh import load_clean_table, refresh
from tillmart.plans.ingest.type_inference import infer_types
from tillmart.plans.warehouse import Warehouse
from tillmart.sources.csv_exports import (
    get_accepted_records,
    check_lines,
    rejected_lines,
)
from tillmart.sources.tables import read_table, replace_table


def _read_checked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_lines(read_table(spark, data_dir, "transaction_csv"))


def csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines that pass validation as typed records."""
    return get_accepted_records(_read_checked_lines(spark, data_dir), "line_id")


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the CSV lines that fail validation, so they can be traced and fixed."""
    rejects = rejected_lines(_read_checked_lines(spark, data_dir))
    return replace_table(rejects, Warehouse.at(spark, output_dir).quarantine_path)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from its values, to show why an explicit schema is used instead."""
    return infer_types(read_table(spark, data_dir, "transaction_csv"))


def csv_to_clean_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load, profile and clean the CSV exports into the clean table, and return the stored result."""
    warehouse = Warehouse.at(spark, output_dir)
    load_clean_table(_read_checked_lines(spark, data_dir), warehouse)
    return cast_sequence_to_int(warehouse.clean_table())


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline from CSV exports to dashboard documents and return a one-row summary. Idempotent."""
    return refresh(
        _read_checked_lines(spark, data_dir), Warehouse.at(spark, output_dir)
    )
