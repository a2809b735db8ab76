"""Streaming jobs match their batch results after incremental runs, a replayed batch and a run with no new data."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import inheritable_thread_target

from tests.comparison import assert_matches_definition
from tests.odd_tables import generate_edge_case_tables
from tests.support import append_table_file, csv_text, create_df, line, message, rows_of
from tillmart.cli import main
from tillmart.plans.warehouse import Warehouse
from tillmart.registry import discover_queries
from tillmart.sources.tables import stream_table
from tillmart.streaming.csv_ingest import CsvIngest
from tillmart.streaming.job import STATE_STORE_CONF
from tillmart.streaming.live_sales import CleanAppend
from tillmart.streaming.repeats import deduplicate_by_keys

STREAMING_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name.startswith("stream_")
}


def delete_last_commit(output_dir):
    """Simulate a crash after a batch's output is written but before it is committed to the checkpoint."""
    [commits_dir] = Path(output_dir).glob("streams/*/checkpoint/commits")
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_in_instalments(spark, name, folder):
    tables = generate_edge_case_tables()
    data_dir = str(folder / "data")
    output_dir = str(folder / "output")
    append_table_file(data_dir, "transaction_lines", tables["transaction_lines"])
    for run_index in range(3):
        for table in set(tables) - {"transaction_lines"}:
            append_table_file(data_dir, table, tables[table][run_index::3])
        STREAMING_QUERIES[name](spark, data_dir, output_dir)
        if run_index == 1:
            delete_last_commit(output_dir)
    assert_matches_definition(
        name, STREAMING_QUERIES[name](spark, data_dir, output_dir), data_dir
    )


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    run = inheritable_thread_target(spark)(run_in_instalments)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMING_QUERIES)
    ) as pool:
        # Force compaction on every batch, including the replayed one.
        patch.setattr("tillmart.streaming.categories.COMPACT_EVERY", 1)
        return {
            name: pool.submit(run, spark, name, tmp_path_factory.mktemp(name))
            for name in STREAMING_QUERIES
        }


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_job_resumes_without_data_loss_or_duplicates(interrupted_runs, name):
    interrupted_runs[name].result()


def test_most_duplicate_messages_are_dropped_before_state_store(spark, tmp_path):
    append_table_file(
        tmp_path,
        "transaction_feed",
        [message(1)] * 20_000 + [message(2, transaction_id="T2")],
    )
    feed_df = stream_table(spark, str(tmp_path), "transaction_feed").select(
        "feed_id", "transaction_id"
    )
    writer = (
        deduplicate_by_keys(feed_df, ["feed_id"])
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    assert (
        state.numRowsTotal == 2 and state.customMetrics["numDroppedDuplicateRows"] < 10
    )


def test_imputation_values_persist_across_restarts(spark, tmp_path):
    for run_index, days in enumerate([2, 9]):
        append_table_file(
            tmp_path,
            "transaction_feed",
            [message(run_index, transaction_id=f"T{run_index}", delivery_days=None)],
        )
        job = CleanAppend(
            spark,
            str(tmp_path / "job"),
            history=create_df(spark, [line(delivery_days=days)]),
        )
        result_df = job.catch_up(stream_table(spark, str(tmp_path), "transaction_feed"))
    assert rows_of(result_df, "transaction_id", "delivery_days") == [
        ("T0", 2),
        ("T1", 2),
    ]
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)


def test_new_csv_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing_dir.mkdir()
    # The last line of the second file is deliberately truncated.
    for name, lines in {
        "a.csv": [csv_text()],
        "b.csv": [csv_text(transaction_id="T2"), "", "T3,O"],
    }.items():
        (landing_dir / name).write_text("\n".join(lines))
        assert main(["ingest", str(landing_dir), warehouse.root]) == 0

    job = CsvIngest(spark, warehouse.stream_path("csv_ingest"))
    assert rows_of(job.records(), "transaction_id") == [("T1",), ("T2",)]
    assert rows_of(job.quarantine(), "file_name", "reason", "line_text") == [
        ("b.csv", "bad_shape", "T3,O")
    ]
    assert [report[:5] for report in rows_of(job.result())] == [
        ("a.csv", 0, 1, 0, 10),
        ("b.csv", 1, 1, 1, 10),
    ]
