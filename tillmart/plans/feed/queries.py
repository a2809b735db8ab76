"""Jobs that merge the ``transaction_feed`` table into warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans.feed import ledger, monthly
from tillmart.plans.warehouse import Warehouse
from tillmart.sources.tables import read_lines, read_table, get_table_version


def feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the ledger and return the resulting non-voided lines.

    The first run initializes the ledger from the history. Later runs reuse it, preserving all previous merges.
    """
    path = Warehouse.at(spark, output_dir).ledger_path
    if not ledger.is_ledger_initialized(spark, path):
        ledger.initialize_ledger(read_lines(spark, data_dir), path)
    ledger.merge_feed(read_table(spark, data_dir, "transaction_feed"), path)
    return ledger.read_ledger(spark, path)


def incremental_monthly_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the monthly metrics if needed, restate only the months the feed changes, and return all months.

    If the warehouse has a ledger, the feed is merged into it and the metrics are synced from its changed partitions,
    so the feed only needs new messages. Without a ledger, the feed must contain all messages since initialization.
    """
    warehouse = Warehouse.at(spark, output_dir)
    path = warehouse.monthly_path
    raw = read_lines(spark, data_dir)
    feed = read_table(spark, data_dir, "transaction_feed")
    monthly.ensure_metrics_initialized(
        raw, get_table_version(spark, data_dir, "transaction_lines"), path
    )
    if ledger.is_ledger_initialized(spark, warehouse.ledger_path):
        ledger.merge_feed(feed, warehouse.ledger_path)
        monthly.sync_with_ledger(spark, warehouse.ledger_path, path)
    else:
        monthly.restate_months(raw, feed, path)
    return monthly.read_metrics(spark, path)
