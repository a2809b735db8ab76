"""Test helpers for building small tables and comparing query results."""

import math
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from tillmart.schema import LINE_COLUMNS, MONEY_TYPE, TABLE_TYPES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    MONEY_TYPE: pa.decimal128(12, 2),
}

FEED_START_TIME = datetime(2025, 7, 1, tzinfo=timezone.utc)

# A synthetic transaction line. All names used in the tests are fictional.
DEFAULT_LINE = {
    "transaction_id": "T1",
    "order_id": "O1",
    "order_date": date(2025, 3, 5),
    "order_time": "10:00:00",
    "order_year": 2025,
    "order_status": "Fulfilled",
    "customer_id": "C1",
    "customer_name": "Ana Test",
    "customer_age": 40,
    "customer_gender": "Female",
    "customer_segment": "Household",
    "store_id": "S1",
    "store_name": "Main Street",
    "country": "Veldoria",
    "region": "Lowlands",
    "city": "Norby",
    "sales_channel": "Web Shop",
    "product_id": "P1",
    "product_name": "Pan",
    "product_category": "Kitchenware",
    "product_subcategory": "Pans",
    "quantity": 1,
    "unit_price": Decimal("10.00"),
    "discount_percentage": 0.0,
    "sales_amount": Decimal("10.00"),
    "cost_amount": Decimal("8.00"),
    "profit": Decimal("2.00"),
    "shipping_method": "Ground",
    "delivery_days": 3,
    "return_flag": "No",
    "return_reason": None,
    "customer_rating": 4.0,
    "inventory_level": 50,
    "promotion_code": None,
    "sales_representative": "Bo Test",
    "payment_method": "Cash",
}


def line(**overrides):
    """Return ``DEFAULT_LINE`` with overrides applied. Amounts and dates may be passed as strings."""
    values = DEFAULT_LINE | overrides
    for column, data_type in TABLE_TYPES["transaction_lines"].items():
        if data_type == MONEY_TYPE and values[column] is not None:
            values[column] = Decimal(values[column])
    if isinstance(values["order_date"], str):
        values["order_date"] = date.fromisoformat(values["order_date"])
    return values | {
        "order_year": overrides.get("order_year", values["order_date"].year)
    }


def message(feed_id, change_kind="new", hours=0, **overrides):
    """Build a change feed message for ``line(**overrides)``, sent ``hours`` after ``FEED_START_TIME``."""
    envelope = {
        "feed_id": feed_id,
        "sent_at": FEED_START_TIME + timedelta(hours=hours),
        "change_kind": change_kind,
    }
    return envelope | line(**overrides)


def csv_text(values=DEFAULT_LINE, **verbatim):
    """Serialize a transaction line as a CSV row. Fields in ``verbatim`` are inserted without quoting."""

    def format_field(value):
        text = "" if value is None or value != value else str(value)
        return '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text

    return ",".join(
        verbatim[column] if column in verbatim else format_field(values[column])
        for column in LINE_COLUMNS
    )


def create_arrow_table(rows, table_name="transaction_lines"):
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in TABLE_TYPES[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark, rows, table_name="transaction_lines"):
    return spark.createDataFrame(create_arrow_table(rows, table_name))


def write_tables(folder, **tables):
    """Write all tables as Parquet under ``folder`` and return its path. Unspecified tables are written empty."""
    for table_name in TABLE_TYPES:
        append_table_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def append_table_file(folder, table_name, rows):
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, table_name),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in TABLE_TYPES:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def plain(value):
    """Normalize a Spark or DuckDB value for comparison, converting structs and lists to tuples."""
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple((name, plain(field)) for name, field in value.items())
    if isinstance(value, list):
        return tuple(map(plain, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value + 0.0
    return value


def in_order(rows):
    """Return rows as normalized tuples, sorted by non-float values first to tolerate floating-point error."""
    normalized_rows = [tuple(map(plain, row)) for row in rows]
    return sorted(
        normalized_rows,
        key=lambda row: (repr([v for v in row if not isinstance(v, float)]), repr(row)),
    )


def rows_of(result, *columns):
    return in_order((result.select(*columns) if columns else result).collect())


def assert_same_rows(actual, expected, tolerance=None):
    """Assert that rows are equal as multisets. Doubles must match exactly unless a relative ``tolerance`` is given."""
    actual = in_order(actual)
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected):
        if tolerance:
            expected_row = tuple(
                pytest.approx(v, tolerance, tolerance) if isinstance(v, float) else v
                for v in expected_row
            )
        assert actual_row == expected_row, f"got    {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def data_files(folder):
    """Return the part files under ``folder``. Spark never reuses file names, so a rewritten file has a new path."""
    return set(Path(folder).rglob("part-*"))
