"""End-to-end tests from CSV ingestion to dashboard responses, run through the CLI."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error
from tests.support import csv_text, line, rows_of
from tillmart.cli import main
from tillmart.operators.selection import Selection
from tillmart.plans.dashboard.serving import answer
from tillmart.plans.ingest.refresh import refresh
from tillmart.plans.warehouse import Warehouse
from tillmart.registry import discover_queries
from tillmart.schema import LINE_COLUMNS
from tillmart.sources.clean_table import write_clean_table
from tillmart.sources.csv_exports import check_lines, read_csv_files
from tillmart.sources.json_exports import FILE_NAMES, label_field

HEADER = ",".join(map(label_field, LINE_COLUMNS))

LINES = [
    line(
        transaction_id="T1",
        order_id="O1",
        order_date="2025-01-10",
        customer_name='Test, Ana "Bo"',
    ),
    line(
        transaction_id="T2",
        order_id="O2",
        order_date="2025-02-10",
        sales_amount="30",
        payment_method="upi",
    ),
    line(
        transaction_id="T3",
        order_id="O2",
        order_date="2025-02-10",
        product_category="cycling",
        sales_channel=None,
    ),
]


def write_exports(csv_dir):
    """Write two CSV files containing three valid rows, one duplicate and one intentionally malformed row."""
    csv_dir.mkdir()
    (csv_dir / "till_1.csv").write_text(
        "\n".join([HEADER, *map(csv_text, LINES), "", csv_text(quantity="two")])
    )
    (csv_dir / "till_2.csv").write_bytes(
        "\r\n".join([HEADER, csv_text(LINES[0]), ""]).encode("utf-8-sig")
    )
    return str(csv_dir)


def documents(warehouse):
    return {
        part.parent.name: json.loads(part.read_text())
        for part in Path(warehouse.exports_path).glob("*/part-*")
    }


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("shop")
    assert (
        main(["refresh", write_exports(base_dir / "csv"), str(base_dir / "warehouse")])
        == 0
    )
    return Warehouse(spark, str(base_dir / "warehouse"))


@pytest.fixture
def ask(warehouse, capsys):
    def run_answer_command(*args):
        capsys.readouterr()
        assert main(["answer", warehouse.root, *args]) == 0
        return json.loads(capsys.readouterr().out)

    return run_answer_command


def test_refresh_writes_clean_table_quarantine_and_profile(spark, warehouse):
    clean_rows = rows_of(
        warehouse.clean_table(),
        "transaction_id",
        "customer_name",
        "customer_order_sequence",
    )
    assert clean_rows == [
        ("T1", 'Test, Ana "Bo"', 1),
        ("T2", "Ana Test", 2),
        ("T3", "Ana Test", 3),
    ]
    quarantined_rows = rows_of(spark.read.parquet(warehouse.quarantine_path))
    assert quarantined_rows == [
        ("till_1.csv", "bad_value", "quantity", csv_text(quantity="two"))
    ]

    def read_profile(name):
        return spark.read.json(f"{warehouse.profile_path}/{name}")

    assert rows_of(
        read_profile("shape"), "row_count", "column_count", "duplicate_count"
    ) == [(4, 36, 1)]
    null_stats = rows_of(
        read_profile("missing_values").where("raw_nulls > 0"),
        "column_name",
        "raw_nulls",
        "filled_null_pct",
    )
    assert null_stats == [
        ("promotion_code", 4, 0),
        ("return_reason", 4, 0),
        ("sales_channel", 1, 100 / 3),
    ]
    assert rows_of(read_profile("label_frequencies"), "raw_label", "row_count") == [
        ("Cash", 3),
        ("Female", 4),
        ("upi", 1),
    ]
    assert rows_of(read_profile("age_distribution"), "value_count", "p50") == [(4, 40)]


def test_exports_match_dashboard_format(warehouse):
    exported = documents(warehouse)
    assert set(exported) == set(FILE_NAMES.values())
    assert exported["kpis_summary.json"]["total_revenue"] == 50
    assert exported["payment_methods.json"] == [
        {
            "Payment_Method": "UPI",
            "transaction_count": 1,
            "revenue": 30.0,
            "share_of_transactions_pct": 33.33,
        },
        {
            "Payment_Method": "Cash",
            "transaction_count": 2,
            "revenue": 20.0,
            "share_of_transactions_pct": 66.67,
        },
    ]
    assert [
        record["Sales_Channel"]
        for record in exported["sales_channel_distribution.json"]
    ] == ["Web Shop", None]
    assert list(exported["top_10_products.json"][0])[:3] == [
        "Product_ID",
        "Product_Name",
        "Product_Category",
    ]
    assert list(exported["monthly_sales_trend.json"][0].values())[:3] == [
        2025,
        1,
        "2025-01",
    ]
    assert exported["fulfillment_and_returns.json"] == {
        "return_reasons": [],
        "delivery_speed": [
            {"Delivery_Speed_Category": "Standard", "count": 3, "avg_days": 3.0}
        ],
        "shipping_methods": [
            {"Shipping_Method": "Ground", "count": 3, "avg_days": 3.0, "revenue": 50.0}
        ],
    }


def test_download_writes_exports_as_plain_files(warehouse, tmp_path):
    assert main(["download", warehouse.root, str(tmp_path / "site")]) == 0
    assert {
        file.name: json.loads(file.read_text())
        for file in (tmp_path / "site").iterdir()
    } == documents(warehouse)


def test_failed_refresh_recovers_on_retry(spark, warehouse, tmp_path, monkeypatch):
    def fail_while_writing(clean, path):
        write_clean_table(
            clean.withColumn("city", raise_error(lit("stopped")).cast("string")), path
        )

    retry_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    validated_df = check_lines(read_csv_files(spark, write_exports(tmp_path / "csv")))
    stale_df = warehouse.clean_table().withColumn("order_year", lit(1999))
    write_clean_table(stale_df, retry_warehouse.clean_path)
    assert main(["export", retry_warehouse.root]) == 0
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr("tillmart.plans.warehouse.write_clean_table", fail_while_writing)
        refresh(validated_df, retry_warehouse)

    assert refresh(validated_df, retry_warehouse).first()[:5] == (4, 1, 1, 3, 50.0)
    assert rows_of(retry_warehouse.clean_table()) == rows_of(warehouse.clean_table())
    assert documents(retry_warehouse) == documents(warehouse)


@pytest.mark.parametrize(
    "filters", [[], ["--category", "  "], ["--start", "2025-01", "--end", "2025-02"]]
)
def test_unfiltered_request_is_served_from_export(ask, warehouse, monkeypatch, filters):
    monkeypatch.delattr("tillmart.plans.dashboard.serving.build_documents")
    assert (
        ask("regional", *filters) == documents(warehouse)["regional_performance.json"]
    )


def test_chart_applies_all_filters_except_its_own_dimension(ask):
    bars = ask("categories", "--category", "Cycling", "--start", "2025-02")
    assert [(bar["Product_Category"], bar["revenue"]) for bar in bars] == [
        ("Kitchenware", 30),
        ("Cycling", 10),
    ]
    assert ask("monthly", "--category", "cycling") == []


def test_kpis_include_previous_period_only_if_data_covers_it(ask):
    assert ask("kpis", "--start", "2025-02")["previous"] == {
        "total_revenue": 10.0,
        "total_profit": 2.0,
        "total_orders": 1,
        "total_customers": 1,
        "range": ["2025-01", "2025-01"],
    }
    assert "previous" not in ask("kpis", "--start", "2025-02", "--end", "2025-03")


def test_filters_request_lists_available_options(ask):
    assert ask("filters") == {
        "enabled": True,
        "months": ["2025-01", "2025-02"],
        "categories": ["Cycling", "Kitchenware"],
        "channels": ["Web Shop"],
    }


def test_missing_and_malformed_exports_raise_distinct_errors(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        answer(warehouse, "kpis")
    # Write an intentionally truncated export next to a valid plain-file export.
    Path(warehouse.exports_path).mkdir()
    Path(warehouse.exports_path, FILE_NAMES["kpis"]).write_text('{"total_revenue": 1')
    Path(warehouse.exports_path, FILE_NAMES["segments"]).write_text("[\n]")
    with pytest.raises(ValueError, match="not valid JSON"):
        answer(warehouse, "kpis")
    with pytest.raises(FileNotFoundError):
        answer(warehouse, "monthly")
    assert rows_of(answer(warehouse, "segments")) == [("[\n]",)]


@pytest.mark.parametrize(
    "months",
    [("2024-13", None), (None, "24-01"), ("2024-01\n", None), ("2024-02", "2024-01")],
)
def test_selection_rejects_invalid_months(months):
    with pytest.raises(ValueError, match="month"):
        Selection(*months)


@pytest.mark.parametrize(
    ("months", "before"),
    [
        (("2022-03", "2022-04"), ("2022-01", "2022-02")),
        (("2022-02", "2022-04"), None),
        (("2023-02", None), ("2022-03", "2023-01")),
        (("2024-05", None), None),
        ((None, "2023-06"), None),
    ],
)
def test_preceding_period_within_two_years_of_data(months, before):
    preceding = Selection(*months, category="Cycling").preceding(
        2022 * 12, 2023 * 12 + 11
    )
    assert preceding == (before and Selection(*before, category="Cycling"))


def test_cli_lists_and_runs_queries_by_name(spark, odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [row.split()[0] for row in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "run",
                "kpis_with_previous",
                odd_dir,
                "--set",
                "start=",
                "--set",
                "channel=Fax",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert rows_of(spark.read.parquet(output_path), "total_orders", "previous") == [
        (0, None)
    ]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["run", "mart_weather", "data"], "Unknown query"),
        (
            ["run", "mart_kpis", "data", "--set", "start=2025-01"],
            "no parameter 'start'",
        ),
        (["run", "mart_kpis", "no-such-folder"], "holds neither"),
        (["export", "no-such-folder"], "PATH_NOT_FOUND"),
        (["answer", "warehouse", "kpis", "--start", "soon"], "yyyy-MM"),
    ],
)
def test_cli_reports_invalid_arguments_on_stderr(spark, capsys, arguments, complaint):
    assert main(arguments) == 1
    assert complaint in capsys.readouterr().err
