"""Test request, archive and report queries on a small dataset against hand-computed expected values."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tests.support import (
    FEED_START_TIME,
    append_table_file,
    assert_same_rows,
    data_files,
    create_df,
    line,
    rows_of,
    write_tables,
)
from tillmart.operators.measures import summarize
from tillmart.operators.month_ranges import join_by_range
from tillmart.operators.sales import Sales
from tillmart.plans.inputs import ensure_serving_warehouse
from tillmart.plans.profiling.audits import check_consistency
from tillmart.plans.reports.promotions import incremental_revenue
from tillmart.registry import discover_queries
from tillmart.sources.json_exports import FILE_NAMES

QUERIES = discover_queries()

BICYCLE_FIELDS = {
    "product_id": "P2",
    "product_name": "Bike",
    "product_category": "Cycling",
    "product_subcategory": "Bikes",
}
LATE_DELIVERY_FIELDS = {
    "delivery_days": 7,
    "return_flag": "Yes",
    "return_reason": "Late Delivery",
    "store_id": "S2",
}
LINES = 2 * [
    line(order_date="2025-01-10", promotion_code="No Promotion Code"),
    line(
        transaction_id="T2",
        order_id="O2",
        order_date="2025-02-10",
        payment_method="upi",
        inventory_level=5,
    ),
    line(
        transaction_id="T3",
        order_id="O2",
        order_date="2025-02-10",
        sales_amount="30",
        **BICYCLE_FIELDS,
        **LATE_DELIVERY_FIELDS,
    ),
]
REQUEST_PARAMS = [
    *((dataset, "2025-02", None, None, None) for dataset in FILE_NAMES),
    *((dataset, None, None, None, None) for dataset in FILE_NAMES),
    ("monthly", "2030-01", None, None, None),
    ("kpis", "2025-13", None, None, None),
]
FROM_FEBRUARY_FILTER = f"request_id < {len(FILE_NAMES)}"
# The string elements that look like JSON records are synthetic test data.
ARCHIVE = {
    "payment_methods.json": r'[{"Payment_Method": "upi"}, "{\"Payment_Method\": \"Ghost\"}"]',
    "monthly_sales_trend.json": r'[{"Year_Month": "2020-01", "revenue": 5, "profit": 1}, "{\"revenue\": 9}"]',
}

# Query name -> (row filter, columns to select, expected rows).
EXPECTED = {
    "stored_payment_label_audit": (
        "true",
        "payment_method normal_label",
        [("upi", "UPI"), (None, None)],
    ),
    "stored_monthly_series": (
        "metric = 'revenue'",
        "first_month last_month points",
        [("2020-01", None, [5.0, 0.0])],
    ),
    "annual_summary": (
        "true",
        "order_year revenue orders_count lines_per_order",
        [(2025, 50.0, 2, 1.5)],
    ),
    "stored_export_status": (
        "status != 'not_found' OR file_name = 'kpis_summary.json'",
        "status file_id record_count",
        [("ok", 0, 2), ("ok", 1, 2), ("not_found", None, None)],
    ),
    "quarter_seasonality": (
        "true",
        "order_quarter profit_margin_pct share_of_year_pct",
        [(1, 12.0, 100.0)],
    ),
    "watch_metrics": (
        "period_name = '2025-02' AND metric IN ('profit_margin_pct', 'return_rate_pct', 'discount_frequency_pct')",
        "metric metric_value is_met",
        [
            ("profit_margin_pct", 10.0, False),
            ("return_rate_pct", 50.0, False),
            ("discount_frequency_pct", 0.0, True),
        ],
    ),
    "country_rollup": (
        "true",
        "country region revenue orders_count",
        [
            ("Veldoria", "Lowlands", 50.0, 2),
            ("Veldoria", None, 50.0, 2),
            (None, None, 50.0, 2),
        ],
    ),
    "dimension_shares": (
        "dimension = 'category'",
        "group_label revenue_pct orders_pct aov",
        [("Cycling", 60.0, 50.0, 30.0), ("Kitchenware", 40.0, 100.0, 10.0)],
    ),
    "product_concentration": (
        "true",
        "product_id revenue_rank cumulative_pct",
        [("P2", 1, 60.0), ("P1", 2, 100.0)],
    ),
    "label_group_shares": (
        "true",
        "group_label item_count amount share_pct",
        [
            ("Late Delivery", 1, 30.0, 100.0),
            ("Cash", 2, 40.0, 66.67),
            ("UPI", 1, 10.0, 33.33),
        ],
    ),
    "delivery_tier_returns": (
        "true",
        "delivery_speed_category share_pct return_rate_pct late_returned_value",
        [("Standard", 66.67, 0.0, 0.0), ("Delayed", 33.33, 100.0, 30.0)],
    ),
    "weekday_day_part_sales": (
        "day_part = 'Morning'",
        "store_id day_name store_share_pct",
        [("S1", "Friday", 50.0), ("S1", "Monday", 50.0), ("S2", "Monday", 100.0)],
    ),
    "low_stock_positions": (
        "true",
        "store_id product_id inventory_level recent_units",
        [("S1", "P1", 5, 2)],
    ),
    "cohort_retention": (
        "true",
        "months_since retention_pct revenue",
        [(0, 100.0, 10.0), (1, 100.0, 40.0)],
    ),
    "new_versus_repeat": (
        "true",
        "purchase_kind orders_count aov",
        [("first", 1, 10.0), ("repeat", 1, 40.0)],
    ),
    "promotion_performance": (
        "true",
        "promotion_code revenue",
        [("NO PROMOTION CODE", 10.0), ("No Promotion Code", 40.0)],
    ),
    "delivery_delay_hotspots": (
        "true",
        "store_id expected_delayed delay_ratio p90_days late_returned_value",
        [("S1", 0.5, 0.0, 3, 0.0), ("S2", 0.5, 2.0, 7, 30.0)],
    ),
    "product_return_audit": (
        "true",
        "product_id rate_low_pct is_flagged top_reason",
        [("P2", 100 / (1 + 1.96**2), False, "Late Delivery")],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    columns = (
        "request_id",
        "requested_at",
        "dataset",
        "start_month",
        "end_month",
        "category",
        "channel",
    )
    requests = [
        dict(zip(columns, (i, FEED_START_TIME, *params)))
        for i, params in enumerate(REQUEST_PARAMS)
    ]
    exports = [
        {
            "file_id": file_id,
            "run_id": 1,
            "written_at": FEED_START_TIME,
            "file_name": name,
            "file_text": text,
        }
        for file_id, (name, text) in enumerate(ARCHIVE.items())
    ]
    base_dir = tmp_path_factory.mktemp("by-hand")
    return write_tables(
        base_dir,
        transaction_lines=LINES,
        dashboard_requests=requests,
        stored_exports=exports,
    )


@pytest.fixture(scope="module")
def results(spark, data_dir):
    @inheritable_thread_target(spark)
    def run_query(name):
        condition, columns, _ = EXPECTED[name]
        return rows_of(
            QUERIES[name](spark, data_dir).where(condition), *columns.split()
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name][2], tolerance=1e-9)


def test_clean_table_is_reused_until_input_changes(spark, tmp_path):
    def get_months():
        return (
            ensure_serving_warehouse(spark, data_dir, str(tmp_path))
            .menus()
            .first()
            .months
        )

    data_dir = write_tables(tmp_path / "data", transaction_lines=LINES[:1])
    assert get_months() == ["2025-01"]
    initial_files = data_files(tmp_path / "clean_lines")
    assert (
        get_months() == ["2025-01"]
        and data_files(tmp_path / "clean_lines") == initial_files
    )
    append_table_file(data_dir, "transaction_lines", LINES)
    assert get_months() == ["2025-01", "2025-02"]


def test_ranges_covering_all_months_are_deduplicated(spark):
    def assert_single_range(ranges):
        assert rows_of(ranges) == [(100, 147)]
        return ranges

    requests_df = spark.range(30_000).selectExpr(
        "nullif(100 - id, 0) AS first_month", "147 + id AS last_month"
    )
    assert (
        join_by_range(requests_df, (100, 147), [], assert_single_range)
        .distinct()
        .count()
        == 30_000
    )


def test_extreme_values_are_neither_dropped_nor_clipped(spark):
    outlier = line(
        customer_rating=1e22,
        unit_price="300000000",
        discount_percentage=100 / 3,
        sales_amount="200000000",
    )
    raw_df = create_df(spark, [outlier])
    assert (
        summarize(Sales.from_raw(raw_df), [], ["average_rating"]).first().average_rating
        == 1e22
    )
    assert rows_of(check_consistency(raw_df).where("check_name = 'amount'")) == [
        ("amount", 1, 0)
    ]


def test_promotion_code_on_one_line_attributes_entire_order(spark):
    def make_order(index, code, uplift):
        order_fields = {"order_id": f"{code}{index}"}
        non_promo_line = line(
            unit_price=50 + index % 2 + uplift,
            sales_amount=50 + index % 2 + uplift,
            **order_fields,
        )
        return [
            line(promotion_code=code, sales_amount=8 if code else 10, **order_fields),
            non_promo_line,
        ]

    uplift_by_code = {None: 0, "IDLE": 0, "WORKS": 7}
    lines = [
        row
        for code, uplift in uplift_by_code.items()
        for i in range(10)
        for row in make_order(i, code, uplift)
    ]
    ineffective_promo, effective_promo = sorted(
        incremental_revenue(Sales.from_raw(create_df(spark, lines))).collect()
    )
    assert ineffective_promo.return_on_discount == -1
    assert (
        effective_promo.incremental_low
        < 10 * (7 - 2)
        < effective_promo.incremental_high
    )
