"""Streaming jobs for new sales in the transaction feed. Amendments and voids are ignored."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, window, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from tillmart.functions.features import LINE_FEATURES
from tillmart.functions.rules import derive_columns
from tillmart.functions.targets import TARGETS
from tillmart.operators.cleaning import (
    PURCHASE_SORT_COLUMNS,
    compute_fills_from_raw,
    get_median_source_columns,
    clean_columns,
    get_raw_source_columns,
)
from tillmart.operators.dedupe import FINGERPRINT_COLUMNS, fingerprint, latest
from tillmart.operators.measures import (
    sum_by_keys,
    get_required_columns,
    build_additive_terms,
    measures,
    get_required_totals,
)
from tillmart.schema import CLEAN_TYPES, LINE_COLUMNS, LINE_TYPES, to_ddl
from tillmart.streaming.job import StreamJob
from tillmart.streaming.repeats import deduplicate_by_keys

IS_SALE = "change_kind = 'new'"


def deduplicate_sales(feed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given raw columns of deduplicated sales. A sale resent as a new message counts as a duplicate.

    The state stores only a 16-byte fingerprint per sale rather than the full row.
    """
    sales_df = feed_df.where(IS_SALE).select(
        *columns, *fingerprint(feed_df, LINE_COLUMNS)
    )
    return deduplicate_by_keys(sales_df, FINGERPRINT_COLUMNS).select(*columns)


@dataclass(frozen=True)
class CleanAppend(StreamJob):
    """Appends cleaned sales to a table, imputing missing values with medians from the raw ``history``.

    The medians are persisted on the first run, so that imputation does not depend on when a sale arrives.
    """

    history: DataFrame
    columns: tuple[str, ...] = (
        "transaction_id",
        "order_date",
        "customer_gender",
        "region",
        "product_category",
        "payment_method",
        "sales_amount",
        "customer_rating",
        "delivery_days",
        "profit_margin_pct",
        "day_part",
        "delivery_speed_category",
    )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        fill_values = self._fills() if get_median_source_columns(self.columns) else None
        clean_df = clean_columns(
            deduplicate_sales(stream, get_raw_source_columns(self.columns)),
            self.columns,
            fill_values,
        )
        return clean_df.writeStream.format("parquet").option(
            "path", self.path("clean_lines")
        )

    def result(self) -> DataFrame:
        return self.read(
            "clean_lines", to_ddl({name: CLEAN_TYPES[name] for name in self.columns})
        )

    def _fills(self) -> Column:
        column_types = {
            name: LINE_TYPES[name] for name in get_median_source_columns(self.columns)
        }
        if self.read("medians", to_ddl(column_types)).isEmpty():
            self.replace(
                "medians",
                compute_fills_from_raw(self.history, self.columns).select("fills.*"),
            )
        medians = self.read("medians", to_ddl(column_types)).first()
        return struct(
            *(
                lit(medians[name]).cast(data_type).alias(name)
                for name, data_type in column_types.items()
            )
        )


class DailyChannelSales(StreamJob):
    """Maintains sales totals by order date and channel. Late messages update the totals for their order date."""

    KEYS = ("order_date", "sales_channel")
    TOTALS = ("line_count", "revenue", "profit", "units_sold")
    SCHEMA = "order_date date, sales_channel string, line_count bigint, revenue double, profit double, units_sold bigint"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        sales_df = deduplicate_sales(
            stream, [*self.KEYS, *get_required_columns(self.TOTALS)]
        )
        daily_totals_df = sum_by_keys(
            sales_df.select(*self.KEYS, *build_additive_terms(*self.TOTALS)),
            self.KEYS,
            self.TOTALS,
        )
        metrics_df = daily_totals_df.select(*self.KEYS, *measures(*self.TOTALS))
        return metrics_df.writeStream.outputMode("complete").foreachBatch(
            lambda batch_df, _: self.replace("daily_sales", batch_df)
        )

    def result(self) -> DataFrame:
        return self.read("daily_sales", self.SCHEMA)


class CustomerTotals(StreamJob):
    """Maintains running totals per customer. Cardinality is high, so each batch writes only updated customers."""

    SCHEMA = (
        "customer_id string, line_count bigint, revenue double, first_date date, last_date date, "
        "first_transaction_id string"
    )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        sales_df = deduplicate_sales(
            stream.dropna(subset="customer_id"),
            ["customer_id", "sales_amount", *PURCHASE_SORT_COLUMNS],
        )
        first_purchase = F.min(struct(*PURCHASE_SORT_COLUMNS))
        customer_totals_df = sales_df.groupBy("customer_id").agg(
            count("*").alias("line_count"),
            zeroifnull(F.sum("sales_amount")).cast("double").alias("revenue"),
            first_purchase["order_date"].alias("first_date"),
            F.max("order_date").alias("last_date"),
            first_purchase["transaction_id"].alias("first_transaction_id"),
        )
        return customer_totals_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: self.append(
                "customer_totals", batch_df, batch_id
            )
        )

    def result(self) -> DataFrame:
        return latest(
            self.read_batches("customer_totals", self.SCHEMA),
            ["customer_id"],
            ["batch_id"],
        ).drop("batch_id")


class MarginMonitor(StreamJob):
    """Tracks margin and discount frequency over seven-day windows on ``sent_at``, sliding daily at midnight UTC."""

    SHOWN = (
        "line_count",
        "revenue",
        "profit",
        "profit_margin_pct",
        "discount_frequency_pct",
    )
    ALERTS = {
        "margin_alert": "profit_margin_pct",
        "discount_alert": "discount_frequency_pct",
    }
    SCHEMA = (
        "window_start date, line_count bigint, revenue double, profit double, profit_margin_pct double, "
        "discount_frequency_pct double, margin_alert boolean, discount_alert boolean"
    )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        total_names = get_required_totals(self.SHOWN)
        sales_df = stream.where(IS_SALE).select(
            "feed_id",
            "sent_at",
            *derive_columns(get_required_columns(total_names), LINE_FEATURES)
        )
        deduplicated_df = deduplicate_by_keys(sales_df, ["feed_id"])
        window_totals_df = sum_by_keys(
            deduplicated_df.select("sent_at", *build_additive_terms(*total_names)),
            [window("sent_at", "7 days", "1 day")],
            total_names,
        )
        # Derive the date from epoch seconds, since a cast to date would depend on the session time zone.
        window_start = expr(
            "date_from_unix_date(int(unix_seconds(window.start) div 86400)) AS window_start"
        )
        metrics_df = window_totals_df.select(
            window_start, *measures(*self.SHOWN)
        ).withColumns(
            {
                alert: ~TARGETS[metric].is_met(col(metric))
                for alert, metric in self.ALERTS.items()
            }
        )
        return metrics_df.writeStream.outputMode("complete").foreachBatch(
            lambda batch_df, _: self.replace("weeks", batch_df)
        )

    def result(self) -> DataFrame:
        return self.read("weeks", self.SCHEMA)
