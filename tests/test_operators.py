"""Tests skew-resistant operators against brute-force results, using small blocks and chunks to exercise boundaries."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.odd_tables import generate_lines
from tests.support import assert_same_rows, create_df, in_order, line, rows_of, settings
from tillmart.operators.cleaning import (
    PURCHASE_SORT_COLUMNS,
    SEQUENCE_FEATURES,
    add_purchase_sequence,
)
from tillmart.operators.components import connected_components
from tillmart.operators.cooccurrence import find_frequent_pairs
from tillmart.operators.quantiles import medians, compute_percentiles
from tillmart.operators.ranking import with_running_sums
from tillmart.schema import LINE_COLUMNS

PURCHASE_COLUMNS = ["customer_id", *PURCHASE_SORT_COLUMNS]


def reference_purchase_numbers(lines):
    distinct_lines = [
        dict(zip(LINE_COLUMNS, row))
        for row in set(in_order(record.values() for record in lines))
    ]
    histories = defaultdict(list)
    for record in distinct_lines:
        histories[record["customer_id"]].append(
            [record[name] for name in PURCHASE_SORT_COLUMNS]
        )
    for customer, history in histories.items():
        history.sort(
            key=lambda purchase: [(value is not None, value) for value in purchase]
        )
        yield from (
            (customer, *purchase, number, int(number == 1))
            for number, purchase in enumerate(history, 1)
        )


def make_single_customer_lines(count):
    return [
        line(transaction_id=f"T{n}", order_date=date(2024, 1 + n % 12, 1 + n % 28))
        for n in range(count)
    ]


SKEWED_LINES = {
    "odd lines": generate_lines(random.Random(2)),
    "one customer": make_single_customer_lines(600),
    "no customer": [
        record | {"customer_id": None} for record in make_single_customer_lines(600)
    ],
    "copies of one line": make_single_customer_lines(200)
    + [line(order_date="2024-06-06")] * 400,
    "versions of one line": [line(quantity=n // 2) for n in range(600)],
}


@pytest.mark.parametrize("lines", SKEWED_LINES.values(), ids=SKEWED_LINES)
def test_purchase_sequence_is_correct_across_blocks(spark, lines):
    raw_df = create_df(spark, lines).repartition(4)
    actual = rows_of(
        add_purchase_sequence(raw_df, [*PURCHASE_COLUMNS, "quantity"], block_rows=20)
    )
    assert_same_rows(
        [row[:4] + row[5:] for row in actual], reference_purchase_numbers(lines)
    )
    assert actual == rows_of(
        add_purchase_sequence(raw_df, [*PURCHASE_COLUMNS, "quantity"])
    )


@pytest.mark.parametrize(
    "name", ["one customer", "no customer", "versions of one line"]
)
def test_purchase_sequence_spreads_hot_customer_across_partitions(spark, name):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = add_purchase_sequence(
            create_df(spark, SKEWED_LINES[name]), PURCHASE_COLUMNS, block_rows=20
        )
        partition_sizes = Counter(
            row[0]
            for row in result.select(spark_partition_id(), *SEQUENCE_FEATURES).collect()
        )
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


@pytest.mark.parametrize("groups", [[], ["shop"]])
@pytest.mark.parametrize("block_rows", [1, 25, 1000])
def test_running_sums(spark, groups, block_rows):
    rng = random.Random(3)
    rows = [
        (rng.choice(["a", "a", "a", None, f"b{n}"]), n, rng.choice([None, -5, 0, 3, 8]))
        for n in range(300)
    ]
    expected = []
    for shop in {row[0] for row in rows} if groups else ["all"]:
        group_rows = [row for row in reversed(rows) if shop in ("all", row[0])]
        running_sums = accumulate(row[2] or 0 for row in group_rows)
        expected += [
            (*row, rank, total)
            for rank, (row, total) in enumerate(zip(group_rows, running_sums), 1)
        ]

    df = spark.createDataFrame(rows, "shop string, number int, amount int")
    sum_exprs = {"place": lit(1), "so_far": col("amount")}
    assert_same_rows(
        with_running_sums(
            df, groups, [-col("number")], sum_exprs, block_rows
        ).collect(),
        expected,
    )


def test_ranking_with_tens_of_thousands_of_blocks(spark):
    ranked_df = with_running_sums(
        spark.range(300_000), [], [-col("id")], {"place": lit(1)}, block_rows=5
    )
    assert ranked_df.selectExpr("count_if(place + id = 300000)").first()[0] == 300_000


def test_quantiles_are_exact_for_any_distribution(spark):
    rng = random.Random(4)
    samples = {
        "spread": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-200, 200) for _ in range(400)
        ],
        "crowded": [1000 + rng.random() / 100 for _ in range(399)],
        "repeated": [float(rng.choice([-1, 0, 0, 7])) for _ in range(250)],
        "two_clusters": [1.0, 1.0, 500.0, 500.0],
        "single": [2.5],
        "absent": [],
    }
    padded = (values + [None, math.nan] * 201 for values in samples.values())
    df = spark.createDataFrame(
        list(zip(*padded)), ", ".join(f"{name} double" for name in samples)
    )

    expected = [
        statistics.median(values) if values else None for values in samples.values()
    ]
    assert rows_of(medians(df, list(samples))) == [tuple(expected)]
    percentiles = (1, 25, 50, 99, 100)
    expected = [
        (
            name,
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles
            ),
        )
        for name, values in samples.items()
        if values
    ]
    assert_same_rows(
        compute_percentiles(df, list(samples), percentiles).collect(), expected
    )


@pytest.mark.parametrize(
    ("min_together", "chunk_items"), [(3, 100), (3, 4), (2, 2), (1, 4)]
)
def test_frequent_pairs(spark, min_together, chunk_items):
    rng = random.Random(5)
    baskets = [
        rng.sample(range(40), size)
        for size in [40, 38, 25, 25, 12, 9, 5] + [1, 2, 3] * 30
    ]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, count, support[a], support[b])
        for (a, b), count in pair_counts.items()
        if count >= min_together
    ]

    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    items_df = spark.createDataFrame(rows, "basket int, item int")
    assert_same_rows(
        find_frequent_pairs(items_df, min_together, chunk_items).collect(), expected
    )


def test_frequent_pairs_avoids_pair_explosion_for_large_baskets(spark):
    # Baskets 0 and 1 hold 100,000 items, or five billion pairs each. Items 0 and 1 share a third; the rest sell alone.
    third_basket_expr = "if(id < 2, 2, id + 3)"
    items_df = spark.range(100_000).selectExpr(
        f"explode(array(0, 1, {third_basket_expr})) AS basket", "id AS item"
    )
    assert rows_of(find_frequent_pairs(items_df, 3)) == [(0, 1, 3, 3, 3)]


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    chain = random.Random(6).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(201, 260)),
        (300, 301),
        (301, 302),
        (302, 300),
    ]
    members = defaultdict(list)
    for node, component in connected_components(
        spark.createDataFrame(edges + edges[:5])
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == [
        [*range(150)],
        [*range(200, 260)],
        [300, 301, 302],
    ]
    assert all(component in nodes for component, nodes in members.items())
