"""Tests that approximate queries stay within their error bounds and the preview returns unmodified rows."""

from collections import Counter

import numpy as np
import pytest

from tests.support import in_order, run_sql
from tillmart.definitions import load_sql_definition
from tillmart.plans.profiling import queries
from tillmart.plans.profiling.sketches import (
    KEY_COLUMNS,
    PERCENTILES,
    QUANTILE_COLUMNS,
    find_frequent_keys,
)
from tillmart.plans.requests.queries import approx_request_distincts


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    estimates = {
        row[:2]: row
        for row in queries.approx_column_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(QUANTILE_COLUMNS) * len(PERCENTILES)
    for name in QUANTILE_COLUMNS:
        _, rows = run_sql(
            data_dir,
            f"SELECT {name}::DOUBLE FROM ({load_sql_definition('distinct_lines')})",
        )
        values = np.sort(
            [value for (value,) in rows if value is not None and value == value]
        )
        actual = [estimates[name, percentile] for percentile in PERCENTILES]
        assert {row.value_count for row in actual} == {len(values)}
        if not len(values):
            assert {row.estimate for row in actual} == {None}
            continue
        assert sorted(actual, key=lambda row: row.estimate) == actual
        for row in actual:
            ranks = np.flatnonzero(values == row.estimate) + 1
            assert (
                np.abs(ranks - len(values) * row.percent_point / 100).min()
                <= len(values) / 1000 + 1
            )


def test_finds_all_frequent_keys_within_count_error(spark, data_dir):
    _, rows = run_sql(
        data_dir, f"SELECT {', '.join(KEY_COLUMNS)} FROM transaction_lines"
    )
    exact = Counter(
        key for row in rows for key in zip(KEY_COLUMNS, row) if key[1] is not None
    )
    approx = {
        row[:2]: row.row_estimate
        for row in queries.approx_frequent_keys(spark, data_dir).collect()
    }
    assert set(approx) >= {
        key for key, count in exact.items() if count >= 0.005 * len(rows)
    }
    assert all(
        exact[key] >= 0.004 * len(rows)
        and abs(approx[key] - exact[key]) <= len(rows) / 1000
        for key in approx
    )


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key = "CASE WHEN id % 1000 < 5 THEN 'in' WHEN id % 10000 BETWEEN 10 AND 48 THEN 'out' ELSE string(id) END AS key"
    [row] = find_frequent_keys(
        spark.range(1_000_000).selectExpr(key), ["key"]
    ).collect()
    assert row.key_value == "in" and abs(row.row_estimate - 5000) <= 1000


def test_request_distinct_counts_are_within_tolerance_and_sums_are_exact(
    spark, data_dir
):
    _, expected = run_sql(data_dir, load_sql_definition("exact_request_counts"))
    actual = sorted(approx_request_distincts(spark, data_dir).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for row, (*_, orders, customers) in zip(actual, expected):
        assert abs(row.orders_estimate - orders) <= max(3, 0.05 * orders)
        assert abs(row.customers_estimate - customers) <= max(3, 0.05 * customers)


def test_preview_returns_first_raw_rows_unchanged(spark, data_dir):
    _, rows = run_sql(data_dir, "FROM transaction_lines ORDER BY transaction_id")
    preview = sorted(
        queries.profile_first_rows(spark, data_dir).collect(),
        key=lambda row: row.row_no,
    )
    assert [row[:2] for row in preview] == [
        (row_number, row[0]) for row_number, row in enumerate(rows[:10], 1)
    ]
    assert Counter(in_order(row[1:] for row in preview)) <= Counter(in_order(rows))
