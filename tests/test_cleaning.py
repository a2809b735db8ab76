"""Test the boundary cases of the cleaning rules against hand-computed expected values."""

import pytest

from tests.support import create_df, line, rows_of
from tillmart.functions.labels import OFFICIAL_LABEL_RULES
from tillmart.operators.cleaning import (
    MEDIAN_IMPUTED_COLUMNS,
    clean_lines,
    compute_fills_from_raw,
    standardize_label_columns,
)
from tillmart.operators.dedupe import distinct_rows
from tillmart.operators.sales import Sales
from tillmart.schema import CLEAN_TYPES, LINE_COLUMNS
from tillmart.sources.tables import read_lines

NAN = float("nan")

# Each rule is (output column, source column, {raw value: expected value}).
RULES = [
    (
        "day_part",
        "order_time",
        {
            "05:59:59": "Night",
            "06:00:00": "Morning",
            "11:59:59": "Morning",
            None: "Night",
        },
    ),
    (
        "day_part",
        "order_time",
        {"12:00:00": "Afternoon", "17:00:00": "Evening", "22:00:00": "Night"},
    ),
    (
        "order_hour",
        "order_time",
        {
            "00:00:00": 0,
            "23:59:59": 23,
            "24:00:00": None,
            "9:00:00": None,
            "noon": None,
        },
    ),
    (
        "day_name",
        "order_date",
        {"2024-02-29": "Thursday", "2024-03-03": "Sunday", "2024-03-04": "Monday"},
    ),
    (
        "is_weekend",
        "order_date",
        {"2024-03-01": 0, "2024-03-02": 1, "2024-03-03": 1, "2024-03-04": 0},
    ),
    (
        "age_group",
        "customer_age",
        {-1: "<25", 24: "<25", 25: "25-34", 34: "25-34", 35: "35-49", 50: "50+"},
    ),
    (
        "delivery_speed_category",
        "delivery_days",
        {1: "Next Day / Express", 2: "Standard", 4: "Standard", 5: "Delayed"},
    ),
    (
        "stock_status",
        "inventory_level",
        {-3: "Low Stock", 29: "Low Stock", 30: "Adequate"},
    ),
    (
        "rating_class",
        "customer_rating",
        {2.0: "Negative", 3.0: "Neutral", 3.5: "No Review", 4.0: "Positive"},
    ),
    ("is_returned", "return_flag", {"Yes": 1, "yes": 0, "Yes ": 0, None: 0}),
    ("has_discount", "discount_percentage", {0.01: 1, 0.0: 0, NAN: 0, None: 0}),
    ("unit_cost", "quantity", {3: 2.67, 64: 0.13, 0: None, -1: None}),
    (
        "profit_margin_pct",
        "sales_amount",
        {"1600": 0.13, "-1600": -0.13, "0": None, "9999999999.99": 0.0},
    ),
    (
        "customer_gender",
        "customer_gender",
        {" NON BINARY": "Non-binary", None: "Unspecified", "  ": ""},
    ),
    (
        "region",
        "region",
        {
            "NRW": "North Rhine-westphalia",
            "north east ": "Northeast",
            "ÉVRY-LE-PONT": "Évry-le-pont",
        },
    ),
    (
        "payment_method",
        "payment_method",
        {" DebitCard": "Debit Card", "PAYPAL": "PayPal", "upi": "Upi", None: "Other"},
    ),
]


def create_lines_df(spark, column, values):
    return create_df(
        spark,
        [
            line(transaction_id=f"T{i}", **{column: value})
            for i, value in enumerate(values)
        ],
    )


@pytest.mark.parametrize(
    ("column", "source", "outcomes"), RULES, ids=[rule[0] for rule in RULES]
)
def test_cleaning_rule_produces_expected_values(spark, column, source, outcomes):
    clean_df = clean_lines(
        create_lines_df(spark, source, outcomes), ["transaction_id", column]
    )
    assert [value for _, value in rows_of(clean_df)] == list(outcomes.values())


def test_clean_table_matches_declared_schema(spark):
    assert clean_lines(create_df(spark, [line()])).dtypes == list(CLEAN_TYPES.items())


def test_marts_collapse_whitespace_in_payment_labels(spark):
    sales = Sales.from_raw(
        create_lines_df(
            spark, "payment_method", ["  credit \t card", "paypal\t", "upi", "a\xa0b"]
        )
    )
    assert rows_of(sales.lines("payment_method")) == [
        ("A\xa0b",),
        ("Credit Card",),
        ("PayPal",),
        ("UPI",),
    ]


def test_label_standardization_is_idempotent(spark, odd_dir):
    standardized_df = standardize_label_columns(read_lines(spark, odd_dir))
    assert rows_of(standardize_label_columns(standardized_df)) == rows_of(
        standardized_df
    )


def test_medians_ignore_duplicates_and_are_truncated_for_integer_columns(spark):
    low = line(
        customer_age=30, delivery_days=-2, customer_rating=3.0, inventory_level=None
    )
    high = line(
        customer_age=31, delivery_days=-1, customer_rating=4.0, inventory_level=None
    )
    missing = line(
        transaction_id="T2",
        customer_age=None,
        delivery_days=None,
        customer_rating=NAN,
        inventory_level=None,
    )
    clean_df = clean_lines(create_df(spark, [low, high, high, high, missing])).where(
        "transaction_id = 'T2'"
    )
    assert rows_of(clean_df, *MEDIAN_IMPUTED_COLUMNS, "stock_status") == [
        (30, -1, 3.5, None, "Adequate")
    ]


def test_filtered_view_imputes_with_global_medians(spark):
    lines = [
        line(delivery_days=days, sales_channel="Shop Floor") for days in (7, 8, 9)
    ] + [line(delivery_days=None)]
    web_sales = Sales.from_raw(create_df(spark, lines)).where(
        lambda sales_channel: sales_channel == "Web Shop"
    )
    assert rows_of(web_sales.lines("delivery_days")) == [(8,)]


def test_fill_values_and_label_rules_are_configurable(spark):
    raw_df = create_df(
        spark, [line(inventory_level=None, region="NRW"), line(inventory_level=80)]
    )
    fill_values = compute_fills_from_raw(
        raw_df, fill_from={"inventory_level": "customer_rating"}
    ).scalar()
    clean_df = clean_lines(
        raw_df, ["inventory_level", "region"], fill_values, OFFICIAL_LABEL_RULES
    )
    assert rows_of(clean_df) == [(4, "North Rhine-Westphalia"), (80, "Lowlands")]


def test_deduplication_keeps_rows_that_differ_in_any_column(spark):
    complete_line = line(return_reason="Damaged", promotion_code="THAW15")
    variants = [
        complete_line,
        *(complete_line | {column: None} for column in LINE_COLUMNS),
    ]
    assert distinct_rows(create_df(spark, variants * 2), ["quantity"]).count() == len(
        variants
    )


def test_deduplication_respects_column_boundaries(spark):
    locations = [
        ("ab", "c"),
        ("a", "bc"),
        ("abc", ""),
        ("", "abc"),
        ("abc", None),
        (None, "abc"),
    ]
    locations += [
        pair
        for delimiter in ",\x00\x1f\xff�"
        for pair in [(f"a{delimiter}", "b"), ("a", f"{delimiter}b")]
    ]
    lines = [line(region=region, city=city) for region, city in locations]
    assert distinct_rows(create_df(spark, lines), ["quantity"]).count() == len(
        locations
    )


def test_deduplication_ignores_sign_of_nan_and_zero(spark):
    lines = [
        line(customer_rating=sign * NAN, discount_percentage=sign * 0.0)
        for sign in (1, -1)
    ]
    assert distinct_rows(create_df(spark, lines), ["quantity"]).count() == 1
    assert len(clean_lines(create_df(spark, lines)).collect()) == 1
