"""Tests that feed merges are independent of batching and order, and rewrite only changed month partitions."""

import random

import pytest

from tests.comparison import assert_matches_definition
from tests.odd_tables import generate_edge_case_tables
from tests.support import data_files, create_df, line, message, rows_of, write_tables
from tillmart.plans.feed import ledger, monthly
from tillmart.plans.feed.queries import feed_upsert, incremental_monthly_refresh
from tillmart.sources.tables import read_lines, write_months

HISTORY = [
    line(transaction_id=f"T{month}", order_date=f"2025-0{month}-01")
    for month in (1, 2, 3)
]
JANUARY_TO_APRIL_AMENDMENT = message(
    1, "amend", order_date="2025-04-01", sales_amount="25"
)


def feed(spark, *messages):
    return create_df(spark, messages, "transaction_feed")


def test_merge_is_idempotent_and_independent_of_batch_order(
    spark, odd_dir, tmp_path, monkeypatch
):
    # Only the last batch is small enough to broadcast.
    monkeypatch.setattr(ledger, "BROADCAST_BYTES", 2000)
    monkeypatch.setattr("tillmart.operators.hot_keys.HOT_ROWS", 1)
    messages = generate_edge_case_tables()["transaction_feed"]
    random.Random(8).shuffle(messages)
    ledger.initialize_ledger(read_lines(spark, odd_dir), str(tmp_path))
    for batch in (messages[200:], messages[:190], messages[180:205]):
        ledger.merge_feed(feed(spark, *batch), str(tmp_path))
    assert_matches_definition(
        "feed_upsert", ledger.read_ledger(spark, str(tmp_path)), odd_dir
    )

    files_before = data_files(tmp_path)
    assert ledger.merge_feed(feed(spark, *messages), str(tmp_path)) == []
    assert data_files(tmp_path) == files_before


def test_only_newer_message_restores_voided_line(spark, tmp_path):
    def merge_and_read(*messages):
        ledger.merge_feed(feed(spark, *messages), str(tmp_path))
        return rows_of(ledger.read_ledger(spark, str(tmp_path)), "feed_id")

    ledger.initialize_ledger(
        create_df(spark, [line(), line(quantity=2)]), str(tmp_path)
    )
    assert merge_and_read(message(5, "void", hours=10)) == []
    assert (
        merge_and_read(message(9, "new", hours=9), message(4, "amend", hours=10)) == []
    )
    assert merge_and_read(message(6, "amend", hours=10)) == [(6,)]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    ledger.initialize_ledger(create_df(spark, HISTORY), str(tmp_path))
    february_files = data_files(tmp_path / "year_month=2025-02")
    assert ledger.merge_feed(
        feed(spark, JANUARY_TO_APRIL_AMENDMENT), str(tmp_path)
    ) == ["2025-01", "2025-04"]
    assert (
        february_files and data_files(tmp_path / "year_month=2025-02") == february_files
    )
    ledger_df = ledger.read_ledger(spark, str(tmp_path)).selectExpr(
        "transaction_id", "month(order_date)"
    )
    assert rows_of(ledger_df) == [("T1", 4), ("T2", 2), ("T3", 3)]


def test_restatement_is_idempotent_drops_empty_months_and_skips_unchanged_months(
    spark, tmp_path
):
    raw_df = create_df(spark, HISTORY)
    monthly.initialize_metrics(raw_df, str(tmp_path))
    february_files = data_files(tmp_path / "current" / "year_month=2025-02")
    feed_df = feed(
        spark,
        JANUARY_TO_APRIL_AMENDMENT,
        message(2, transaction_id="T9", order_date="2025-03-09"),
    )
    for _ in range(2):
        assert monthly.restate_months(raw_df, feed_df, str(tmp_path)) == [
            "2025-01",
            "2025-03",
            "2025-04",
        ]
        metrics_df = monthly.read_metrics(spark, str(tmp_path))
        assert rows_of(
            metrics_df, "year_month", "revenue", "is_restated", "revenue_before"
        ) == [
            ("2025-02", 10, False, 10),
            ("2025-03", 20, True, 10),
            ("2025-04", 25, True, 0),
        ]
    assert (
        february_files
        and data_files(tmp_path / "current" / "year_month=2025-02") == february_files
    )


def test_rerun_preserves_later_merges_and_unchanged_partitions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        transaction_lines=HISTORY,
        transaction_feed=[JANUARY_TO_APRIL_AMENDMENT],
    )
    february_partitions = [
        tmp_path / table / "year_month=2025-02"
        for table in ("ledger", "monthly_figures/current")
    ]
    for job in (feed_upsert, incremental_monthly_refresh):
        job(spark, data_dir, str(tmp_path))
    files_before = list(map(data_files, february_partitions))
    ledger.merge_feed(
        feed(spark, message(2, transaction_id="T9")), str(tmp_path / "ledger")
    )

    ledger_df = feed_upsert(spark, data_dir, str(tmp_path))
    assert rows_of(ledger_df, "transaction_id") == [("T1",), ("T2",), ("T3",), ("T9",)]
    assert incremental_monthly_refresh(spark, data_dir, str(tmp_path)).count() == 3
    assert (
        all(files_before) and list(map(data_files, february_partitions)) == files_before
    )


def test_crash_during_partition_overwrite_loses_no_data(spark, tmp_path, monkeypatch):
    def truncate_march_and_crash(df, path, keep_others=False):
        if keep_others:
            df.drop("year_month").limit(0).write.parquet(
                f"{path}/year_month=2025-03", mode="overwrite"
            )
            raise OSError("crashed")
        write_months(df, path)

    path = str(tmp_path / "ledger")
    ledger.initialize_ledger(create_df(spark, HISTORY), path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crashed"):
        patch.setattr("tillmart.sources.tables.write_months", truncate_march_and_crash)
        ledger.merge_feed(feed(spark, message(2, transaction_id="T9")), path)
    assert rows_of(ledger.read_ledger(spark, path), "transaction_id") == [
        ("T1",),
        ("T2",),
        ("T3",),
        ("T9",),
    ]


def test_metrics_sync_with_ledger_without_replaying_feed(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    path = str(tmp_path / "figures")
    ledger.initialize_ledger(
        create_df(spark, [*HISTORY, line(transaction_id="T4")]), ledger_path
    )
    monthly.initialize_metrics(
        create_df(spark, [*HISTORY, line(transaction_id="T4")]), path
    )
    february_files = data_files(f"{path}/current/year_month=2025-02")

    ledger.merge_feed(feed(spark, JANUARY_TO_APRIL_AMENDMENT), ledger_path)
    assert monthly.sync_with_ledger(spark, ledger_path, path) == ["2025-01", "2025-04"]
    ledger.merge_feed(feed(spark, message(2, "void", transaction_id="T4")), ledger_path)
    assert monthly.sync_with_ledger(spark, ledger_path, path) == ["2025-03"]
    assert monthly.sync_with_ledger(spark, ledger_path, path) == []
    assert rows_of(
        monthly.read_metrics(spark, path),
        "year_month",
        "revenue",
        "is_restated",
        "revenue_before",
    ) == [
        ("2025-02", 10, False, 10),
        ("2025-03", 10, True, 20),
        ("2025-04", 25, True, 0),
    ]
    assert (
        february_files
        and data_files(f"{path}/current/year_month=2025-02") == february_files
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_metrics_from_ledger_match_sql_definition(spark, tmp_path, request, folder):
    data_dir = request.getfixturevalue(folder)
    feed_upsert(spark, data_dir, str(tmp_path))
    metrics_df = incremental_monthly_refresh(spark, data_dir, str(tmp_path))
    assert_matches_definition("incremental_monthly_refresh", metrics_df, data_dir)
