"""Tests for the physical plan properties that determine how jobs scale."""

import re
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import assert_matches_definition
from tests.support import create_df, line, message, settings, write_tables
from tillmart.operators.cleaning import clean_lines
from tillmart.operators.dedupe import FINGERPRINT_COLUMNS, distinct_rows
from tillmart.operators.selection import Selection
from tillmart.operators.shuffles import PackedTexts
from tillmart.plans.feed.ledger import initialize_ledger
from tillmart.plans.inputs import read_sales
from tillmart.plans.marts.catalog import MARTS, build_marts
from tillmart.plans.warehouse import Warehouse
from tillmart.registry import discover_queries
from tillmart.schema import LINE_COLUMNS
from tillmart.sources.clean_table import write_clean_table
from tillmart.sources.csv_exports import check_lines
from tillmart.sources.tables import read_lines, read_table
from tillmart.sources.workspace import materialize

QUERIES = discover_queries()

# The JVM does not JIT-compile methods larger than this.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's untruncated plan, with AQE and auto-broadcast disabled."""

    def plan_of(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.debug.maxToStringFields": "200",
    }
    with settings(spark, conf):
        yield plan_of


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames that jobs write to Parquet, including intermediate tables."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


def columns_read(plan):
    """Return the columns read by each scan in the plan."""
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def get_shuffle_keys(plan):
    """Return the hash partitioning keys of each shuffle, excluding reused exchanges."""
    return [
        set(re.findall(r"(\w+)#", keys))
        for keys in re.findall(r"- Exchange hashpartitioning(.*)", plan)
    ]


def test_filtered_mart_prunes_clean_table_columns_and_partitions(
    spark, plan_of, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    write_clean_table(clean_lines(create_df(spark, [line()])), warehouse.clean_path)
    plan = plan_of(
        MARTS["shipping_methods"].rows(
            warehouse.sales(), Selection("2025-03", "2025-04", "Cycling")
        )
    )
    [columns] = columns_read(plan)
    assert columns == {
        "shipping_method",
        "delivery_days",
        "sales_amount",
        "product_category",
        "order_month",
    }
    assert re.search(r"PartitionFilters: \[[^]]*order_year", plan)
    assert (
        "In(order_month, [3,4])" in plan and "EqualTo(product_category,Cycling)" in plan
    )


def test_filters_on_raw_lines_are_pushed_down(spark, plan_of, odd_dir):
    assert "EqualTo(return_flag,Yes)" in plan_of(
        QUERIES["mart_return_reasons"](spark, odd_dir)
    )


def test_unused_columns_are_shuffled_only_as_a_fingerprint(spark, plan_of, odd_dir):
    shuffle_keys = get_shuffle_keys(plan_of(QUERIES["top_regions"](spark, odd_dir)))
    assert shuffle_keys == [
        {"country", "region"},
        {"country", "region", "sales_amount", *FINGERPRINT_COLUMNS},
    ]


@pytest.mark.parametrize(
    "block_rows, keys", [(10**6, {"customer_id"}), (1000, {"customer_id", "_block"})]
)
def test_full_rows_are_scanned_and_shuffled_once(
    spark, plan_of, written, sample_dir, block_rows, keys
):
    clean_df = clean_lines(read_lines(spark, sample_dir), block_rows=block_rows)
    plans = [
        plan
        for plan in map(plan_of, [*written, clean_df])
        if "transaction_lines" in plan
    ]
    [full_row_plan] = [plan for plan in plans if "customer_name" in plan]
    assert columns_read(full_row_plan).count(
        set(LINE_COLUMNS)
    ) == 1 and get_shuffle_keys(full_row_plan) == [keys]
    if "_block" in keys:
        assert_matches_definition("clean_table_rebuild", clean_df, sample_dir)


def test_ledger_initialization_shuffles_full_rows_once(
    spark, plan_of, written, odd_dir, tmp_path
):
    initialize_ledger(read_lines(spark, odd_dir), str(tmp_path))
    assert get_shuffle_keys(plan_of(written[-1])) == [{"year_month", "bucket"}]


def test_hot_transaction_rows_are_reduced_before_shuffle(
    spark, plan_of, odd_dir, monkeypatch
):
    monkeypatch.setattr("tillmart.operators.hot_keys.HOT_ROWS", 1)
    result = QUERIES["repeated_transactions"](spark, odd_dir)
    assert re.search(r"BroadcastHashJoin .*Inner", plan_of(result))
    assert_matches_definition("repeated_transactions", result, odd_dir)


def test_median_imputation_uses_single_scan(spark, plan_of, odd_dir):
    assert len(columns_read(plan_of(QUERIES["mart_demographics"](spark, odd_dir)))) == 1


@pytest.mark.parametrize("name", ["csv_typed_load"])
def test_row_level_validation_parses_once_without_shuffle(
    spark, plan_of, odd_dir, name
):
    plan = plan_of(QUERIES[name](spark, odd_dir))
    assert "Exchange" not in plan and plan.count("from_csv") <= 1


@pytest.mark.parametrize("name", ["mart_kpis", "mart_payments"])
def test_no_python_udfs_or_cross_joins(spark, plan_of, written, odd_dir, name):
    result = QUERIES[name](spark, odd_dir)
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", "".join(map(plan_of, [*written, result]))
    )


def test_codegen_for_widest_stages_stays_under_jit_limit(
    spark, plan_of, written, odd_dir
):
    clean_df = clean_lines(read_lines(spark, odd_dir), block_rows=50)
    validated_df = check_lines(read_table(spark, odd_dir, "transaction_csv"))
    for result in (
        written[-1],
        clean_df.sortWithinPartitions("order_year", "order_month"),
        validated_df,
    ):
        method_sizes = [
            int(size)
            for size in re.findall(
                r"maxMethodCodeSize:(\d+)", plan_of(result, "codegen")
            )
        ]
        assert 0 < max(method_sizes) < JIT_LIMIT_BYTES


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    # On a cluster, spark.checkpoint.dir is set before startup. Changing it at runtime must be explicitly allowed.
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = materialize(session.range(3), "numbers").inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def get_shuffle_partition_counts(plan):
    """Return (keys, partition count) for each hash shuffle with an explicit partition count."""
    shuffles = re.findall(
        r"- Exchange hashpartitioning\((.*), (\d+)\), REPARTITION_BY_NUM", plan
    )
    return [(set(re.findall(r"(\w+)#", keys)), int(count)) for keys, count in shuffles]


def write_skewed_dataset(output_dir, num_rows):
    """Write a dataset of `num_rows` lines, half of which belong to one customer."""
    lines = [
        line(
            transaction_id=f"T{n}",
            order_id=f"O{n // 3}",
            customer_id=f"C{n % 2 * n % 50}",
            order_date=f"2025-{n % 12 + 1:02d}-01",
            product_category=["Cycling", "Kitchenware", None][n % 7 % 3],
            payment_method=["Cash", "paypal", "Apple Pay"][n % 3],
        )
        for n in range(num_rows)
    ]
    return write_tables(output_dir, transaction_lines=lines)


@pytest.mark.parametrize("count", [120, 360])
def test_purchase_sequence_partitions_scale_with_row_count(
    spark, plan_of, written, tmp_path, monkeypatch, count
):
    monkeypatch.setattr("tillmart.operators.shuffles.TASK_LINES", 10)
    data_dir = write_skewed_dataset(tmp_path, count)
    result = QUERIES["kpis_with_previous"](spark, data_dir)
    [(keys, num_partitions)] = get_shuffle_partition_counts(plan_of(written[0]))
    assert keys == {"customer_id"} and num_partitions >= count / 10
    assert_matches_definition("kpis_with_previous", result, data_dir)


def write_similar_regions_dataset(output_dir):
    """Write a dataset with duplicate rows, repeated IDs and (country, region) keys that collide if concatenated."""
    # Synthetic country and region names.
    locations = [
        (None, "A"),
        ("A", None),
        (None, None),
        ("", "A"),
        ("A", ""),
        ("AB", "C"),
        ("A", "BC"),
    ]
    lines = [
        line(
            country=country,
            region=region,
            order_id=f"O{n}",
            customer_id=[None, "C1", ""][n % 3],
        )
        for size, (country, region) in enumerate(locations, 1)
        for n in range(size)
    ]
    return write_tables(output_dir, transaction_lines=2 * lines)


def test_groups_are_counted_separately_on_hash_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "tillmart.operators.groupings._group_hash",
        lambda level, keys: f"xxhash64({level})",
    )
    data_dir = write_similar_regions_dataset(tmp_path)
    records = build_marts(read_sales(spark, data_dir), ["regional"])["regional"]
    assert_matches_definition(
        "mart_regional", MARTS["regional"].in_order(records), data_dir
    )


def test_ledger_initialization_partitions_scale_with_row_count(
    spark, plan_of, written, odd_dir, monkeypatch
):
    monkeypatch.setattr("tillmart.operators.shuffles.TASK_LINES", 40)
    result = QUERIES["feed_upsert"](spark, odd_dir)
    [(keys, num_partitions)] = get_shuffle_partition_counts(plan_of(written[0]))
    assert (
        keys == {"year_month", "bucket"}
        and num_partitions >= read_lines(spark, odd_dir).count() / 40
    )
    assert_matches_definition("feed_upsert", result, odd_dir)


def test_large_insert_heavy_feed_uses_broadcast_anti_join(
    spark, plan_of, written, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillmart.plans.feed.ledger.BROADCAST_BYTES", 200)
    history = [line(), line(transaction_id="T99")]
    messages = [message(n, transaction_id=f"T{n}") for n in range(20)]
    data_dir = write_tables(
        tmp_path, transaction_lines=history, transaction_feed=messages
    )
    result = QUERIES["feed_upsert"](spark, data_dir)
    assert re.search(r"BroadcastHashJoin .*LeftAnti", "".join(map(plan_of, written)))
    assert_matches_definition("feed_upsert", result, data_dir)


def test_packed_string_columns_round_trip_through_shuffle(
    spark, plan_of, written, tmp_path
):
    # Synthetic names that deliberately include control characters.
    names = ["", None, "\x1e", "\x1f", "a\x1fb", "a\x1e", "Zoë", " "]
    data_dir = write_tables(
        tmp_path,
        transaction_lines=2
        * [
            line(
                transaction_id=f"T{n}", store_name=store, sales_representative=sales_rep
            )
            for n, (store, sales_rep) in enumerate(product(names, names))
        ],
    )
    result = QUERIES["clean_table_rebuild"](spark, data_dir)
    after_shuffle, before_shuffle = plan_of(written[0]).split("Exchange")
    assert "array_join" in before_shuffle and "split(" in after_shuffle
    assert_matches_definition("clean_table_rebuild", result, data_dir)


@pytest.mark.parametrize("codes", [0, 3, 1000])
def test_dictionary_encoded_strings_round_trip_through_shuffle(
    spark, plan_of, written, tmp_path, monkeypatch, codes
):
    monkeypatch.setattr("tillmart.operators.shuffles.MIN_CODED_ROWS", 1)
    monkeypatch.setattr("tillmart.operators.shuffles.MAX_CODES", codes)
    # Synthetic names that deliberately include control characters.
    names = ["", None, "\x1e", "\x1f", "a\x1fb", "Zoë", "long " * 100]
    lines = [
        line(
            transaction_id=f"T{n % 2}",
            order_date=f"2025-0{n % 3 + 1}-01",
            store_name=store,
            product_name=item,
        )
        for n, (store, item) in enumerate(product(names, names))
    ]
    data_dir = write_tables(tmp_path, transaction_lines=2 * lines)
    result = QUERIES["clean_table_rebuild"](spark, data_dir)
    after_shuffle, before_shuffle = plan_of(written[-2]).split(
        "Exchange hashpartitioning"
    )
    assert (
        before_shuffle.count("BroadcastHashJoin") == 3
        and "Sort [order_date" in after_shuffle
    )
    assert_matches_definition("clean_table_rebuild", result, data_dir)


def test_block_sequencing_of_dictionary_encoded_rows_stays_under_jit_limit(
    spark, plan_of, written, odd_dir, monkeypatch
):
    monkeypatch.setattr("tillmart.operators.shuffles.MIN_CODED_ROWS", 1)
    clean_df = clean_lines(read_lines(spark, odd_dir), block_rows=50)
    method_sizes = [
        int(size)
        for size in re.findall(
            r"maxMethodCodeSize:(\d+)", plan_of(written[-1], "codegen")
        )
    ]
    assert 0 < max(method_sizes) < JIT_LIMIT_BYTES
    assert_matches_definition("clean_table_rebuild", clean_df, odd_dir)


def test_dictionary_encoding_with_many_blocks_stays_under_jit_limit(
    spark, plan_of, written, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillmart.operators.shuffles.MIN_CODED_ROWS", 1)
    data_dir = write_skewed_dataset(tmp_path, 1200)
    clean_df = clean_lines(read_lines(spark, data_dir), block_rows=8)
    method_sizes = [
        int(size)
        for size in re.findall(
            r"maxMethodCodeSize:(\d+)", plan_of(written[-1], "codegen")
        )
    ]
    assert 0 < max(method_sizes) < JIT_LIMIT_BYTES
    assert_matches_definition("clean_table_rebuild", clean_df, data_dir)


def test_packing_preserves_invalid_utf8_bytes(spark):
    # These byte sequences are deliberately invalid UTF-8.
    df = spark.range(1).selectExpr(
        "string(x'61FF') AS first", "string(x'C3') AS second", "string(NULL) AS third"
    )
    packer = PackedTexts(df.columns)
    unpacked_df = packer.unpack(packer.pack(df).repartition(2))
    assert tuple(
        unpacked_df.selectExpr("hex(first)", "hex(second)", "third").first()
    ) == ("61FF", "C3", None)


def test_clean_table_is_written_without_extra_sort(spark, tmp_path):
    dates = ["2025-03-01", "2024-02-01", "2025-01-01", "2024-01-01"]
    df = clean_lines(
        create_df(
            spark,
            [
                line(transaction_id=f"T{n}", order_date=day)
                for n, day in enumerate(dates)
            ],
        )
    )
    assert [str(row.order_date) for row in df.collect()] == sorted(dates)

    conf_before = spark.conf.getAll
    write_clean_table(
        df.repartition(1).sortWithinPartitions("transaction_id"), str(tmp_path)
    )
    assert [
        row.order_month
        for row in spark.read.parquet(f"{tmp_path}/order_year=2025").collect()
    ] == [3, 1]
    assert spark.conf.getAll == conf_before | {
        "spark.sql.maxConcurrentOutputFileWriters": "16"
    }


@pytest.mark.parametrize("name", ["dimension_shares", "country_rollup"])
def test_share_queries_size_id_shuffles_for_all_grouping_levels(
    spark, plan_of, odd_dir, monkeypatch, name
):
    monkeypatch.setattr("tillmart.operators.shuffles.TASK_IDS", 100)
    monkeypatch.setattr("tillmart.operators.hot_keys.HOT_ROWS", 5)
    result = QUERIES[name](spark, odd_dir)
    [order_tasks, customer_tasks] = [
        n for keys, n in get_shuffle_partition_counts(plan_of(result)) if keys == {"id"}
    ]
    assert order_tasks == customer_tasks >= 3 * read_lines(spark, odd_dir).count() / 100
    assert_matches_definition(name, result, odd_dir)


@pytest.mark.parametrize(
    "name", ["label_group_shares", "mart_kpis", "promotion_performance"]
)
def test_distinct_count_partitions_scale_with_row_count(
    spark, plan_of, written, odd_dir, monkeypatch, name
):
    monkeypatch.setattr("tillmart.operators.shuffles.TASK_IDS", 50)
    monkeypatch.setattr("tillmart.operators.hot_keys.HOT_ROWS", 3)
    result = QUERIES[name](spark, odd_dir)
    [(keys, num_partitions)] = get_shuffle_partition_counts(
        "".join(map(plan_of, [*written, result]))
    )
    assert keys == {"id"} and num_partitions >= read_lines(spark, odd_dir).count() / 50
    assert_matches_definition(name, result, odd_dir)


@pytest.mark.parametrize(
    "name, count", [("dimension_shares", 360), ("bucket_features", 120)]
)
def test_deduplicates_only_after_shuffle_sized_by_row_count(
    spark, plan_of, tmp_path, monkeypatch, name, count
):
    monkeypatch.setattr("tillmart.operators.shuffles.TASK_LINES", 10)
    data_dir = write_skewed_dataset(tmp_path, count)
    result = QUERIES[name](spark, data_dir)
    plan = plan_of(result)
    [(keys, num_partitions)] = get_shuffle_partition_counts(plan)
    assert [
        key_set
        for key_set in get_shuffle_keys(plan)
        if key_set >= set(FINGERPRINT_COLUMNS)
    ] == [keys]
    assert num_partitions >= count / 10
    [before_shuffle] = re.findall(
        r"- Exchange hashpartitioning[^\n]*REPARTITION_BY_NUM(.*?)FileScan",
        plan,
        re.DOTALL,
    )
    assert "Aggregate" not in before_shuffle
    assert_matches_definition(name, result, data_dir)


def test_reconciliation_excludes_ids_from_deduplication_shuffle(
    spark, plan_of, written, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillmart.operators.shuffles.TASK_IDS", 20)
    monkeypatch.setattr("tillmart.operators.hot_keys.HOT_ROWS", 5)
    # The median age is 40. Without deduplication it would be 20, putting C2 in two age groups.
    lines = [
        *9 * [line(customer_id="C1", customer_age=20)],
        line(transaction_id="T2", order_id="O2", customer_id="C2", customer_age=40),
        *2
        * [
            line(
                transaction_id="T3",
                order_id="O2",
                customer_id="C2",
                customer_age=None,
                region=None,
            )
        ],
        line(
            transaction_id="T3",
            order_id="O3",
            customer_id=None,
            customer_age=60,
            product_category=None,
        ),
    ]
    data_dir = write_tables(tmp_path, transaction_lines=lines)
    result = QUERIES["mart_reconciliation"](spark, data_dir)
    [dedupe_keys] = [
        keys
        for keys in get_shuffle_keys(plan_of(written[-1]))
        if keys >= set(FINGERPRINT_COLUMNS)
    ]
    assert not dedupe_keys & {"transaction_id", "order_id", "customer_id"}
    assert_matches_definition("mart_reconciliation", result, data_dir)


def test_removes_all_duplicates_and_pre_aggregates_hot_keys(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr("tillmart.operators.shuffles.TASK_LINES", 10)
    monkeypatch.setattr("tillmart.operators.hot_keys.HOT_ROWS", 10)
    lines = [
        *40 * [line(), line(city="Elsewhere")],
        *2
        * [
            line(transaction_id=None),
            line(transaction_id="T2", customer_rating=float("nan")),
        ],
        *(line(transaction_id="T3", customer_rating=zero) for zero in (0.0, -0.0)),
    ]
    result = distinct_rows(
        create_df(spark, lines), ["transaction_id", "customer_rating"]
    )
    assert "Aggregate" in plan_of(result).split("REPARTITION_BY_NUM")[1]
    assert sorted(row.transaction_id or "" for row in result.collect()) == [
        "",
        "T1",
        "T1",
        "T2",
        "T3",
    ]
