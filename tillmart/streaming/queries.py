"""Entry points that run a streaming job on an input table's available data and return the stored result.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans.warehouse import Warehouse
from tillmart.sources.tables import read_lines, stream_table
from tillmart.streaming.categories import CategoryMart
from tillmart.streaming.csv_ingest import CsvIngest
from tillmart.streaming.live_sales import (
    CleanAppend,
    CustomerTotals,
    DailyChannelSales,
    MarginMonitor,
)
from tillmart.streaming.returns import ReturnMatching


def _get_stream_path(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    return Warehouse.at(spark, output_dir).stream_path(job_name)


def _read_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "transaction_feed")


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the available CSV exports and return a per-file ingestion report."""
    job = CsvIngest(spark, _get_stream_path(spark, output_dir, "csv_ingest"))
    return job.catch_up(stream_table(spark, data_dir, "transaction_csv"))


def stream_clean_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean live sales with the same rules as historical data, so that they are usable before the next rebuild."""
    job = CleanAppend(
        spark,
        _get_stream_path(spark, output_dir, "clean_append"),
        history=read_lines(spark, data_dir),
    )
    return job.catch_up(_read_transaction_feed(spark, data_dir))


def stream_daily_channel_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return running sales totals by day and channel."""
    return DailyChannelSales(
        spark, _get_stream_path(spark, output_dir, "daily_channel_sales")
    ).catch_up(_read_transaction_feed(spark, data_dir))


def stream_category_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return category metrics for the transaction feed after applying all amendments and voids."""
    return CategoryMart(
        spark, _get_stream_path(spark, output_dir, "category_mart")
    ).catch_up(_read_transaction_feed(spark, data_dir))


def stream_customer_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each customer's cumulative spend and first purchase in the feed."""
    return CustomerTotals(
        spark, _get_stream_path(spark, output_dir, "customer_totals")
    ).catch_up(_read_transaction_feed(spark, data_dir))


def stream_return_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find sales returned within 30 days, with the return reason and time to return."""
    return ReturnMatching(
        spark, _get_stream_path(spark, output_dir, "return_matching")
    ).catch_up(_read_transaction_feed(spark, data_dir))


def stream_margin_watch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return seven-day sliding window metrics, with alerts where margin or discount frequency misses its target."""
    return MarginMonitor(
        spark, _get_stream_path(spark, output_dir, "margin_watch")
    ).catch_up(_read_transaction_feed(spark, data_dir))
