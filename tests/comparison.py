"""Helpers for validating query results against their reference SQL definitions."""

from tests.support import assert_same_rows, plain, run_sql
from tillmart.definitions import load_sql_definition
from tillmart.operators.cleaning import PURCHASE_SORT_COLUMNS, SEQUENCE_FEATURES

# These queries return unrounded doubles whose last digits depend on evaluation order. All others match exactly.
UNROUNDED_QUERIES = {
    "basket_pairs",
    "delivery_delay_hotspots",
    "discount_margin_regression",
    "product_concentration",
    "product_return_audit",
    "profile_missing_values",
    "profile_numeric_summary",
}

# Versions of the same transaction may be assigned sequence numbers in any order.
QUERIES_WITH_TIES = {"clean_table_rebuild", "csv_to_clean_table"}


def value_types(rows, columns):
    """Return the set of value types in each column, since equality alone cannot distinguish 1, 1.0 and True."""
    return {
        name: {type(plain(value)) for value in values}
        for name, *values in zip(columns, *rows)
    }


def assert_matches_definition(query_name, result_df, data_dir):
    columns, expected = run_sql(data_dir, load_sql_definition(query_name))
    actual = result_df.collect()
    assert result_df.columns == columns, f"got {result_df.columns}, wanted {columns}"

    projections = [columns]
    if query_name in QUERIES_WITH_TIES:
        projections = [
            set(columns) - set(SEQUENCE_FEATURES),
            ["customer_id", *PURCHASE_SORT_COLUMNS, *SEQUENCE_FEATURES],
        ]
    for projection in projections:
        positions = sorted(columns.index(column) for column in projection)
        projected = (
            [[row[position] for position in positions] for row in rows]
            for rows in (actual, expected)
        )
        assert_same_rows(
            *projected, tolerance=1e-9 if query_name in UNROUNDED_QUERIES else None
        )

    actual_types = value_types(actual, columns)
    expected_types = value_types(expected, columns)
    for column in columns:
        assert (
            actual_types[column] == expected_types[column]
        ), f"{column} holds {actual_types[column]}, wanted {expected_types[column]}"

    if query_name.startswith("mart_") and query_name != "mart_reconciliation":
        assert [
            tuple(row) for row in actual
        ] == expected, "the records are in the wrong order"
