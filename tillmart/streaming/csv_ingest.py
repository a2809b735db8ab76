"""Streaming ingestion of CSV exports."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from tillmart.functions.numbers import flag
from tillmart.operators.measures import build_sum_exprs
from tillmart.schema import LINE_TYPES, to_ddl
from tillmart.session import run_concurrently
from tillmart.sources.csv_exports import (
    ACCEPTED,
    REJECTED,
    SKIPPED,
    get_accepted_records,
    check_lines,
    rejected_lines,
)
from tillmart.streaming.job import StreamJob

STATUS_COUNT_COLUMNS = {
    f"{status}_lines": status for status in (SKIPPED, ACCEPTED, REJECTED)
}
REPORT_SCHEMA = f"file_name string, {to_ddl(dict.fromkeys(STATUS_COUNT_COLUMNS, 'bigint'))}, revenue decimal(22,2), first_date date, last_date date"


@dataclass(frozen=True)
class CsvIngest(StreamJob):
    """Appends accepted records and rejected lines to separate tables, and reports per-file statistics.

    Takes a stream of lines with ``file_name`` and ``line_text``. A file's lines may span multiple batches,
    unless ``check`` is ``check_lines_by_header``.
    """

    check: Callable[[DataFrame], DataFrame] = check_lines

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._load)

    def result(self) -> DataFrame:
        """Return each file's line counts by status, plus the revenue and date range of its accepted records."""
        report_df = _aggregate_by_file(self.read_batches("reports", REPORT_SCHEMA))
        return report_df.withColumn("revenue", col("revenue").cast("double"))

    def records(self) -> DataFrame:
        """Return the records accepted so far as raw transaction lines."""
        return self.read_batches("records", to_ddl(LINE_TYPES)).drop("batch_id")

    def quarantine(self) -> DataFrame:
        """Return the lines rejected so far."""
        return self.read_batches(
            "quarantine",
            "file_name string, reason string, bad_column string, line_text string",
        )

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = self.check(batch_df).persist()
        try:
            self.append(
                "reports",
                _aggregate_by_file(_build_line_reports(validated_df)),
                batch_id,
            )
            tables = {
                "records": get_accepted_records(validated_df, "file_name"),
                "quarantine": rejected_lines(validated_df),
            }
            run_concurrently(
                self.spark,
                (
                    partial(self.append, name, df, batch_id)
                    for name, df in tables.items()
                ),
            )
        finally:
            validated_df.unpersist()


def _build_line_reports(validated_df: DataFrame) -> DataFrame:
    is_accepted = col("status") == ACCEPTED
    metric_sources = {
        "revenue": "sales_amount",
        "first_date": "order_date",
        "last_date": "order_date",
    }
    return validated_df.select(
        "file_name",
        *(
            flag(col("status") == status).alias(name)
            for name, status in STATUS_COUNT_COLUMNS.items()
        ),
        *(
            when(is_accepted, col(source)).alias(name)
            for name, source in metric_sources.items()
        ),
    )


def _aggregate_by_file(reports_df: DataFrame) -> DataFrame:
    return reports_df.groupBy("file_name").agg(
        *build_sum_exprs(*STATUS_COUNT_COLUMNS, "revenue"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
