"""The ledger: the persisted table of raw lines that the feed is upserted into.

Rows from the feed retain their ``sent_at`` and ``feed_id``, and voids are stored as tombstones. The ledger
therefore always records the latest message seen for each transaction, so merges are idempotent and independent
of batching and message order. The table is partitioned by month, and a merge rewrites only the partitions
that change.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    month,
    octet_length,
    pmod,
    struct,
    zeroifnull,
)

from tillmart.functions.months import year_month
from tillmart.operators.dedupe import latest, row_hash
from tillmart.operators.frames import with_optimizer_barrier
from tillmart.operators.hot_keys import sample_hot_values
from tillmart.operators.shuffles import (
    PackedTexts,
    repartition_by_keys,
    estimate_tasks_for_lines,
)
from tillmart.schema import LINE_COLUMNS, LINE_TYPES, TABLE_TYPES, to_ddl
from tillmart.sources.stamps import (
    compute_partition_signatures,
    read_marker,
    write_marker,
)
from tillmart.sources.tables import (
    finish_replacement,
    repartition_by_month,
    collect_months,
    create_empty_df,
    read_months,
    replace_months,
    write_months,
)
from tillmart.sources.workspace import materialize

FEED_TYPES = TABLE_TYPES["transaction_feed"]
STORED_SCHEMA = to_ddl(FEED_TYPES | {"year_month": "string"})

# Sort key for the messages of a transaction. Rows from the initial load have nulls here, which sort first.
VERSION_COLUMNS = ("sent_at", "feed_id")

IS_NOT_VOID = "change_kind IS DISTINCT FROM 'void'"

# Broadcast threshold for the IDs and versions in a merge. The size estimate adds a fixed overhead per row.
BROADCAST_BYTES = 64 * 2**20
BYTES_PER_VERSION = 64

# During initialization, months are split into buckets sized so that this many fit in one task.
BUCKETS_PER_TASK = 4

# String payload columns, which can be packed because they are not used as shuffle keys.
PACKED_TEXTS = PackedTexts(
    [
        name
        for name, dtype in LINE_TYPES.items()
        if dtype == "string" and name != "transaction_id"
    ]
)


def with_year_month(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn(
        "year_month", year_month(col("order_year"), month("order_date"))
    )


def get_latest_messages(feed_df: DataFrame) -> DataFrame:
    """Return the latest message for each transaction, which may be a void."""
    return latest(feed_df, ["transaction_id"], VERSION_COLUMNS)


def is_ledger_initialized(spark: SparkSession, path: str) -> bool:
    """Return whether ledger initialization has completed at ``path``."""
    return read_marker(spark, path) is not None


def initialize_ledger(raw_df: DataFrame, path: str) -> None:
    """Overwrite the ledger with the deduplicated raw lines, discarding all previous merges.

    A single shuffle by month and row hash both co-locates duplicates and determines the file layout. Only hot
    transaction IDs are deduplicated beforehand, to avoid sending all of their duplicates to one task.
    """
    spark = raw_df.sparkSession
    month_counts_df = with_year_month(raw_df).groupBy("year_month").count()
    total_rows, max_month_rows = month_counts_df.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    if hot_ids := sample_hot_values(raw_df, ["transaction_id"], total_rows):
        is_hot = col("transaction_id").isin(hot_ids).eqNullSafe(True)
        raw_df = raw_df.where(~is_hot).union(raw_df.where(is_hot).distinct())
    num_buckets = (
        math.floor(estimate_tasks_for_lines(max_month_rows) * BUCKETS_PER_TASK) + 1
    )
    packed_df = PACKED_TEXTS.pack(
        with_year_month(raw_df).withColumn(
            "bucket", pmod(row_hash(raw_df), lit(num_buckets))
        )
    )
    lines_df = PACKED_TEXTS.unpack(
        repartition_by_keys(
            packed_df, ["year_month", "bucket"], estimate_tasks_for_lines(total_rows)
        )
        .distinct()
        .drop("bucket")
    )
    write_months(
        create_empty_df(spark, to_ddl(FEED_TYPES)).unionByName(
            lines_df, allowMissingColumns=True
        ),
        path,
    )
    write_marker(spark, path, "opened")


def merge_feed(feed_df: DataFrame, path: str) -> list[str]:
    """Upsert feed messages into the ledger and return the rewritten months (empty if nothing changed)."""
    stored_df = _read_stored_rows(feed_df.sparkSession, path)
    incoming_df = materialize(
        with_year_month(
            PACKED_TEXTS.unpack(get_latest_messages(PACKED_TEXTS.pack(feed_df)))
        ),
        "incoming",
    )

    incoming_versions_df = incoming_df.select(
        "transaction_id", struct(*VERSION_COLUMNS).alias("offered")
    )
    incoming_versions_df = (
        broadcast(incoming_versions_df)
        if _is_broadcastable(incoming_versions_df)
        else incoming_versions_df
    )
    is_outdated = (struct(*VERSION_COLUMNS) < col("offered")).alias("is_outdated")

    # Find the existing rows for these transactions, and their partitions, with a column-pruned scan.
    matched_df = stored_df.join(incoming_versions_df, "transaction_id").select(
        "transaction_id", "year_month", is_outdated
    )
    matched_df = materialize(matched_df, "held")
    upserts_df = incoming_df.join(
        matched_df.where("NOT is_outdated"), "transaction_id", "left_anti"
    )
    months = sorted(collect_months(matched_df.where("is_outdated"), upserts_df))
    if months:
        # All rows of a transaction have the same version, so they are outdated together.
        outdated_ids_df = matched_df.where("is_outdated").select("transaction_id")
        replace_months(
            _replace_transactions(
                stored_df.where(col("year_month").isin(months)),
                outdated_ids_df,
                upserts_df,
            ),
            path,
            months,
        )
    return months


def _replace_transactions(
    rows: DataFrame, outdated_ids_df: DataFrame, upserts_df: DataFrame
) -> DataFrame:
    """Return ``rows`` with outdated transactions removed and ``upserts_df`` appended, partitioned by month."""
    if _is_broadcastable(outdated_ids_df):
        # A broadcast join preserves the month partitioning, so retained rows are rewritten without a shuffle.
        retained_df = rows.join(
            broadcast(outdated_ids_df), "transaction_id", "left_anti"
        )
        return retained_df.unionByName(
            PACKED_TEXTS.unpack(repartition_by_month(PACKED_TEXTS.pack(upserts_df)))
        )
    # Without the barrier, Spark would push the join down and shuffle the rows before they are packed.
    retained_df = PACKED_TEXTS.pack(rows).withColumn(
        "transaction_id", with_optimizer_barrier(col("transaction_id"))
    )
    retained_df = retained_df.join(outdated_ids_df, "transaction_id", "left_anti")
    return PACKED_TEXTS.unpack(
        repartition_by_month(retained_df.unionByName(PACKED_TEXTS.pack(upserts_df)))
    )


def _is_broadcastable(transactions_df: DataFrame) -> bool:
    (estimated_bytes,) = transactions_df.agg(
        zeroifnull(F.sum(octet_length("transaction_id") + BYTES_PER_VERSION))
    ).first()
    return estimated_bytes <= BROADCAST_BYTES


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the current lines with their source ``feed_id``, which is null for lines from the initial load."""
    return (
        _read_stored_rows(spark, path)
        .where(IS_NOT_VOID)
        .selectExpr(*LINE_COLUMNS, "feed_id")
    )


def read_ledger_months(spark: SparkSession, path: str, months: list[str]) -> DataFrame:
    """Read the current lines for ``months``, including ``year_month`` and ``feed_id``. Other partitions are pruned."""
    return (
        _read_stored_rows(spark, path)
        .where(IS_NOT_VOID)
        .where(col("year_month").isin(months))
    )


def get_month_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """Return a signature for each month that changes whenever its partition is rewritten."""
    finish_replacement(spark, path, STORED_SCHEMA)
    return compute_partition_signatures(spark, path, "year_month")


def _read_stored_rows(spark: SparkSession, path: str) -> DataFrame:
    return read_months(spark, path, STORED_SCHEMA)
