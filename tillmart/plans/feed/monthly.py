"""Monthly metrics table, partitioned by month and incrementally restated from the change feed."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from tillmart.functions.months import year_month
from tillmart.operators.measures import get_required_columns, summarize
from tillmart.operators.sales import Sales
from tillmart.plans.feed.ledger import (
    IS_NOT_VOID,
    VERSION_COLUMNS,
    get_month_versions,
    get_latest_messages,
    read_ledger_months,
    with_year_month,
)
from tillmart.schema import to_ddl
from tillmart.sources.stamps import rebuild_if_stale, read_marker, write_marker
from tillmart.sources.tables import (
    collect_months,
    read_months,
    replace_months,
    write_months,
)
from tillmart.sources.workspace import materialize

METRIC_TYPES = {
    "line_count": "bigint",
    "revenue": "double",
    "profit": "double",
    "units_sold": "bigint",
    "orders_count": "bigint",
    "customers_count": "bigint",
}
STORED_TYPES = (
    {"year_month": "string"}
    | METRIC_TYPES
    | {"is_restated": "boolean", "revenue_before": "double"}
)

# Marker file recording the ledger partition versions that the metrics were last synced to.
SYNCED_VERSIONS_MARKER = "_followed"


def _compute_monthly_metrics(sales: Sales) -> DataFrame:
    return summarize(sales, ["year_month"], list(METRIC_TYPES))


def initialize_metrics(raw: DataFrame, path: str) -> None:
    """Rebuild the metrics table from the raw lines, storing a separate baseline copy for comparison."""
    spark = raw.sparkSession
    _compute_monthly_metrics(Sales.from_raw(raw)).write.parquet(
        f"{path}/opening", mode="overwrite"
    )
    current = _read_baseline_metrics(spark, path).withColumns(
        {"is_restated": lit(False), "revenue_before": col("revenue")}
    )
    write_months(current, f"{path}/current")


def ensure_metrics_initialized(raw: DataFrame, source_version: str, path: str) -> None:
    """Initialize the metrics table unless it was already built from the same ``source_version``."""
    rebuild_if_stale(
        raw.sparkSession,
        f"{path}/opening",
        source_version,
        lambda: initialize_metrics(raw, path),
    )


def restate_months(raw: DataFrame, feed: DataFrame, path: str) -> list[str]:
    """Recompute the months in which the feed adds or removes lines, and return the rewritten months.

    ``feed`` must contain all messages since the table was initialized from ``raw``. Distinct counts cannot be
    updated from deltas, so affected months are fully recomputed. Other months only have their transaction ids scanned.
    """
    spark = raw.sparkSession
    columns = [
        "transaction_id",
        "year_month",
        *get_required_columns(list(METRIC_TYPES)),
    ]
    latest_messages = materialize(
        get_latest_messages(
            with_year_month(feed).select(*columns, *VERSION_COLUMNS, "change_kind")
        ),
        "newest",
    )
    upserts = latest_messages.where(IS_NOT_VOID).select(columns)

    affected_months = collect_months(
        with_year_month(raw).join(latest_messages, "transaction_id", "left_semi"),
        upserts,
    )
    # A month restated by an earlier, shorter feed reverts to its baseline if it is no longer affected.
    months = sorted(
        affected_months | collect_months(read_metrics(spark, path).where("is_restated"))
    )
    if not months:
        return []

    years = sorted({int(month[:-3]) for month in months})
    sales_to_restate = Sales.from_raw(raw).where(
        lambda order_year, order_month: order_year.isin(years)
        & year_month(order_year, order_month).isin(months)
    )
    merged = (
        sales_to_restate.lines(*columns)
        .join(latest_messages, "transaction_id", "left_anti")
        .unionByName(upserts)
    )
    restated = (
        _compute_monthly_metrics(Sales.from_columns(materialize(merged, "merged")))
        .join(
            _read_baseline_metrics(spark, path).selectExpr(
                "year_month", "revenue AS revenue_before"
            ),
            "year_month",
            "left",
        )
        .withColumn("is_restated", col("year_month").isin(affected_months))
        .fillna({"revenue_before": 0.0})
    )
    replace_months(restated, f"{path}/current", months)
    return months


def sync_with_ledger(spark: SparkSession, ledger_path: str, path: str) -> list[str]:
    """Sync the metrics with a ledger initialized from the same raw lines, and return the rewritten months.

    Reads only the ledger partitions that changed since the last sync, across any number of merges, so neither the
    history nor the feed is needed. Partition versions are recorded last, making an interrupted sync safe to retry.
    """
    current_path = f"{path}/current"
    ledger_versions = get_month_versions(spark, ledger_path)
    synced_versions = json.loads(
        read_marker(spark, current_path, SYNCED_VERSIONS_MARKER) or "{}"
    )
    all_months = {
        *ledger_versions,
        *synced_versions,
        *collect_months(read_metrics(spark, path)),
    }
    changed_months = sorted(
        month
        for month in all_months
        if month not in synced_versions
        or synced_versions[month] != ledger_versions.get(month)
    )
    if not changed_months:
        return []

    restated = materialize(
        _compute_ledger_metrics(
            read_ledger_months(spark, ledger_path, changed_months), path
        ),
        "restated",
    )
    stored = read_metrics(spark, path).where(col("year_month").isin(changed_months))
    if months := sorted(
        collect_months(restated.subtract(stored), stored.subtract(restated))
    ):
        replace_months(
            restated.where(col("year_month").isin(months)), current_path, months
        )
    write_marker(
        spark, current_path, json.dumps(ledger_versions), SYNCED_VERSIONS_MARKER
    )
    return months


def _compute_ledger_metrics(lines: DataFrame, path: str) -> DataFrame:
    """Compute monthly metrics, flagging a month as restated if it contains feed lines or has lost baseline lines."""
    feed_counts = lines.groupBy("year_month").agg(count("feed_id").alias("fed_lines"))
    baseline = _read_baseline_metrics(lines.sparkSession, path).selectExpr(
        "year_month", "struct(line_count, revenue) AS opening"
    )
    return (
        _compute_monthly_metrics(Sales.from_columns(lines))
        .join(feed_counts, "year_month")
        .join(baseline, "year_month", "left")
        .withColumn(
            "is_restated",
            expr("fed_lines > 0 OR line_count IS DISTINCT FROM opening.line_count"),
        )
        .withColumn("revenue_before", zeroifnull("opening.revenue"))
        .select(*STORED_TYPES)
    )


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    return read_months(spark, f"{path}/current", to_ddl(STORED_TYPES)).select(
        *STORED_TYPES
    )


def _read_baseline_metrics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(to_ddl({"year_month": "string"} | METRIC_TYPES)).parquet(
        f"{path}/opening"
    )
