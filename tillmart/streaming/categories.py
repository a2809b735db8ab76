"""Incrementally maintained category metrics that reflect amendments and voids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tillmart.operators.cleaning import clean_columns, get_raw_source_columns
from tillmart.operators.frames import union_all
from tillmart.operators.measures import (
    sum_by_keys,
    get_required_columns,
    build_additive_terms,
    measures,
    get_required_totals,
)
from tillmart.plans.feed.ledger import IS_NOT_VOID, VERSION_COLUMNS, get_latest_messages
from tillmart.sources.tables import create_empty_df
from tillmart.streaming.job import StreamJob

SHOWN = (
    "line_count",
    "revenue",
    "profit",
    "units_sold",
    "return_rate_pct",
    "profit_margin_pct",
)
TOTALS = get_required_totals(SHOWN)
BALANCE_SCHEMA = (
    "product_category string, line_count bigint, revenue decimal(22,2), profit decimal(22,2), units_sold bigint, "
    "returned_lines bigint"
)

# Number of batches between compactions of the messages into a snapshot of current versions.
COMPACT_EVERY = 8


class CategoryMart(StreamJob):
    """Maintains per-category metrics over the latest version of each transaction.

    Streaming aggregations do not support retractions. Instead, each batch stores its latest message per
    transaction, looks up the previous versions of those transactions, and applies the delta to the previous
    batch's running totals. A batch depends only on earlier batches, so replays are idempotent.
    """

    SCHEMA = (
        "product_category string, line_count bigint, revenue double, profit double, units_sold bigint, "
        "return_rate_pct double, profit_margin_pct double"
    )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        metadata_columns = ["transaction_id", *VERSION_COLUMNS, "change_kind"]
        value_columns = ["product_category", *get_required_columns(TOTALS)]
        clean_df = clean_columns(
            stream.select(*metadata_columns, *get_raw_source_columns(value_columns)),
            [*metadata_columns, *value_columns],
        )
        return clean_df.select(
            *metadata_columns, "product_category", *build_additive_terms(*TOTALS)
        ).writeStream.foreachBatch(self._book)

    def result(self) -> DataFrame:
        return self.read("categories", self.SCHEMA)

    def _book(self, batch_df: DataFrame, batch_id: int) -> None:
        self.append("messages", get_latest_messages(batch_df), batch_id)
        # Read the batch's partition directly, so that Spark knows its size and broadcasts it only if it is small.
        incoming_df = self.read_batch("messages", batch_df.schema.toDDL(), batch_id)
        history_df = self._earlier_messages(batch_df.schema.toDDL(), batch_id)
        before_df = get_latest_messages(
            history_df.join(incoming_df, "transaction_id", "left_semi")
        )
        after_df = get_latest_messages(before_df.unionByName(incoming_df))

        previous_totals_df = self.read_batch("balances", BALANCE_SCHEMA, batch_id - 1)
        updated_totals_df = sum_by_keys(
            union_all(
                [
                    previous_totals_df,
                    _signed_totals(after_df, 1),
                    _signed_totals(before_df, -1),
                ]
            ),
            ["product_category"],
            TOTALS,
        )
        self.append(
            "balances", updated_totals_df.to(previous_totals_df.schema), batch_id
        )
        totals_df = self.read_batch("balances", BALANCE_SCHEMA, batch_id)
        self.replace(
            "categories",
            totals_df.where("line_count > 0").select(
                "product_category", *measures(*SHOWN)
            ),
        )

    def _earlier_messages(self, schema: str, batch_id: int) -> DataFrame:
        """Return the latest compacted snapshot plus subsequent batches, which bounds the number of batches read.

        Compacts first when due. Compactions alternate between two directories, so a replay still finds its input.
        """

        def read_from_snapshot(compaction_id: int) -> DataFrame:
            recent_batch_ids = range(compaction_id * COMPACT_EVERY, batch_id)
            snapshot_df = (
                self.read(f"versions-{compaction_id % 2}", schema)
                if compaction_id
                else create_empty_df(self.spark, schema)
            )
            return union_all(
                [
                    snapshot_df,
                    *(
                        self.read_batch("messages", schema, recent_id)
                        for recent_id in recent_batch_ids
                    ),
                ]
            )

        compaction_id, batches_since_compaction = divmod(batch_id, COMPACT_EVERY)
        if compaction_id and not batches_since_compaction:
            latest_df = get_latest_messages(read_from_snapshot(compaction_id - 1))
            latest_df.write.parquet(
                self.path(f"versions-{compaction_id % 2}"), mode="overwrite"
            )
        return read_from_snapshot(compaction_id)


def _signed_totals(messages_df: DataFrame, sign: int) -> DataFrame:
    return messages_df.where(IS_NOT_VOID).select(
        "product_category", *((col(name) * sign).alias(name) for name in TOTALS)
    )
