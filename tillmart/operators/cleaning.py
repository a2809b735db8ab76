"""Clean raw lines: deduplicate, impute missing values, standardise labels and add features, in that order.

Each step applies only to the columns that are present, so a job cleans only what it reads.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from tillmart.functions.features import LINE_FEATURES
from tillmart.functions.labels import PLACEHOLDERS, STANDARD_LABEL_RULES
from tillmart.functions.numbers import flag, known
from tillmart.functions.rules import Rule, derive_columns, get_source_columns
from tillmart.operators.dedupe import distinct_rows
from tillmart.operators.hot_keys import Census
from tillmart.operators.quantiles import medians
from tillmart.operators.ranking import BLOCK_ROWS, number_distinct_rows
from tillmart.schema import CLEAN_COLUMNS, LINE_COLUMNS, LINE_TYPES

MEDIAN_IMPUTED_COLUMNS = (
    "customer_age",
    "delivery_days",
    "customer_rating",
    "inventory_level",
)
PURCHASE_SORT_COLUMNS = ("order_date", "order_time", "transaction_id")
SEQUENCE_FEATURES = ("customer_order_sequence", "is_first_purchase")

# String columns whose values repeat together: store, product and sale attributes.
STRING_COLUMN_GROUPS = (
    ("store_id", "store_name", "country", "region", "city", "sales_representative"),
    ("product_id", "product_name", "product_category", "product_subcategory"),
    (
        "order_status",
        "customer_gender",
        "customer_segment",
        "sales_channel",
        "shipping_method",
        "return_flag",
        "return_reason",
        "promotion_code",
        "payment_method",
    ),
)


def get_raw_source_columns(columns: Sequence[str]) -> list[str]:
    """Return the raw columns needed to derive the given clean columns, in schema order."""
    sources = set(get_source_columns(columns, LINE_FEATURES))
    if sources.intersection(SEQUENCE_FEATURES):
        sources.update(("customer_id", *PURCHASE_SORT_COLUMNS))
    return [name for name in LINE_COLUMNS if name in sources]


def get_median_source_columns(columns: Sequence[str]) -> list[str]:
    """Return the raw columns whose medians are needed to derive the given clean columns."""
    return [
        name
        for name in get_raw_source_columns(columns)
        if name in MEDIAN_IMPUTED_COLUMNS
    ]


def compute_median_fills(
    lines: DataFrame, fill_from: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row with a ``fills`` struct of the medians of deduplicated lines, truncated for integer columns.

    Each column uses its own median, unless ``fill_from`` maps it to another column.
    """
    median_columns = get_median_source_columns(lines.columns)
    fill_exprs = (
        f"CAST({(fill_from or {}).get(name, name)} AS {LINE_TYPES[name]}) AS {name}"
        for name in median_columns
    )
    return medians(lines, median_columns).selectExpr(
        f"struct({', '.join(fill_exprs)}) AS fills"
    )


def compute_fills_from_raw(
    raw_df: DataFrame,
    columns: Sequence[str] = MEDIAN_IMPUTED_COLUMNS,
    fill_from: Mapping[str, str] | None = None,
    census: Census | None = None,
) -> DataFrame:
    """Run :func:`compute_median_fills` for the given clean columns in a separate, narrow pass over the raw lines."""
    return compute_median_fills(
        distinct_rows(raw_df, get_median_source_columns(columns), census), fill_from
    )


def impute_missing_values(lines: DataFrame, fills: Column | None = None) -> DataFrame:
    """Fill missing labels with placeholders, and missing numbers with ``fills`` (default: the medians of ``lines``)."""
    placeholders = {
        name: text for name, text in PLACEHOLDERS.items() if name in lines.columns
    }
    filled = lines.fillna(placeholders) if placeholders else lines
    median_columns = get_median_source_columns(lines.columns)
    if not median_columns:
        return filled
    # A scalar subquery lets the medians reuse the shuffle of ``lines`` instead of scanning the input again.
    return (
        filled.withColumn(
            "_fills", compute_median_fills(lines).scalar() if fills is None else fills
        )
        .withColumns(
            {
                name: coalesce(known(col(name)), f"_fills.{name}")
                for name in median_columns
            }
        )
        .drop("_fills")
    )


def standardize_label_columns(
    lines: DataFrame, label_rules: Mapping[str, Rule] = STANDARD_LABEL_RULES
) -> DataFrame:
    """Convert the values in label columns to their canonical spelling."""
    return lines.select(derive_columns(lines.columns, label_rules))


def add_purchase_sequence(
    raw_df: DataFrame, columns: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``columns`` of the deduplicated lines, numbering each customer's lines (not orders) chronologically.

    Each customer's first line is flagged. Lines with a null customer ID are numbered as one group.
    """
    sequence_col, is_first_col = SEQUENCE_FEATURES
    numbered = number_distinct_rows(
        raw_df,
        columns,
        ["customer_id"],
        PURCHASE_SORT_COLUMNS,
        sequence_col,
        block_rows,
        STRING_COLUMN_GROUPS,
    )
    return numbered.withColumns(
        {
            sequence_col: col(sequence_col).cast("bigint"),
            is_first_col: flag(col(sequence_col) == 1),
        }
    )


def cast_sequence_to_int(lines: DataFrame) -> DataFrame:
    """Cast the purchase sequence number to int, the type that queries return.

    It is computed and stored as a bigint so that a refresh does not overflow when the shared counter account
    exceeds two billion lines.
    """
    return lines.withColumn(
        "customer_order_sequence", col("customer_order_sequence").cast("int")
    )


def clean_columns(
    lines: DataFrame,
    columns: Sequence[str],
    fills: Column | None = None,
    label_rules: Mapping[str, Rule] = STANDARD_LABEL_RULES,
) -> DataFrame:
    """Clean ``columns`` of raw lines that are already deduplicated or do not need to be."""
    return standardize_label_columns(
        impute_missing_values(lines, fills), label_rules
    ).select(derive_columns(columns, LINE_FEATURES))


def clean_lines(
    raw_df: DataFrame,
    columns: Sequence[str] = CLEAN_COLUMNS,
    fills: Column | None = None,
    label_rules: Mapping[str, Rule] = STANDARD_LABEL_RULES,
    block_rows: int = BLOCK_ROWS,
    census: Census | None = None,
) -> DataFrame:
    """Return the cleaned ``columns``, one row per distinct raw row. Full rows are read and shuffled only once."""
    if not set(columns).intersection(SEQUENCE_FEATURES):
        return clean_columns(
            distinct_rows(raw_df, get_raw_source_columns(columns), census),
            columns,
            fills,
            label_rules,
        )
    return clean_columns(
        add_purchase_sequence(raw_df, get_raw_source_columns(columns), block_rows),
        columns,
        fills,
        label_rules,
    )
