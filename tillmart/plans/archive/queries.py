"""Jobs over the archived exports in the ``stored_exports`` table."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans.archive import exports
from tillmart.sources.tables import read_table


def stored_export_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files of each archived run are valid, missing or malformed."""
    return exports.check_file_status(read_table(spark, data_dir, "stored_exports"))


def stored_payment_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payment labels in published files and flag whether each is normalized."""
    return exports.audit_payment_labels(read_table(spark, data_dir, "stored_exports"))


def stored_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly series for the dashboard's sparklines from each archived run."""
    return exports.extract_monthly_series(read_table(spark, data_dir, "stored_exports"))
