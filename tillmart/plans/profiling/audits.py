"""Data quality audits for row-level inconsistencies and conflicting duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, when, year

from tillmart.functions.features import is_time_of_day
from tillmart.functions.numbers import known
from tillmart.functions.rules import Rule, apply_rule
from tillmart.operators.dedupe import count_total_and_distinct_rows
from tillmart.operators.frames import explode_variants, union_all
from tillmart.operators.hot_keys import hot_keys
from tillmart.sources.workspace import materialize


def _is_amount_mismatch(
    sales_amount: Column,
    unit_price: Column,
    quantity: Column,
    discount_percentage: Column,
) -> Column:
    """Check whether the sales amount differs from the discounted list price total by more than one cent.

    Decimal arithmetic lets a difference of exactly one cent pass. Discounts that do not fit decimal(13,7) stay doubles.
    """

    def exceeds_tolerance(discount: Column) -> Column:
        return F.abs(sales_amount * 100 - unit_price * quantity * (100 - discount)) > 1

    discount = known(discount_percentage)
    decimal_discount = discount.try_cast("decimal(13,7)")
    return when(
        decimal_discount.cast("double") == discount, exceeds_tolerance(decimal_discount)
    ).otherwise(exceeds_tolerance(discount))


# Each check evaluates to true if the line fails, and to null if a required input is missing.
CHECKS: dict[str, Rule] = {
    "year": lambda order_year, order_date: order_year != year(order_date),
    "profit": lambda profit, sales_amount, cost_amount: profit
    != sales_amount - cost_amount,
    "amount": _is_amount_mismatch,
    "quantity": lambda quantity: quantity <= 0,
    "rating": lambda customer_rating: ~known(customer_rating).between(1, 5),
    "time": lambda order_time: ~is_time_of_day(order_time),
    "return_flag": lambda return_flag: ~return_flag.isin("Yes", "No"),
    "return_reason": lambda return_reason, return_flag: when(
        return_reason.isNotNull(), return_flag != "Yes"
    ),
}


def check_consistency(raw_df: DataFrame) -> DataFrame:
    """Return the number of distinct lines tested and failed for each check."""
    results_df = count_total_and_distinct_rows(
        raw_df, **{f"fails_{name}": apply_rule(check) for name, check in CHECKS.items()}
    )

    def count_lines_where(condition: str) -> Column:
        return expr(f"coalesce(sum(line_count) FILTER (WHERE {condition}), 0)")

    count_exprs = {
        name: {
            "tested_lines": count_lines_where(f"fails_{name} IS NOT NULL"),
            "failed_lines": count_lines_where(f"fails_{name}"),
        }
        for name in CHECKS
    }
    return results_df.select(explode_variants("check_name", count_exprs))


def repeated_transactions(raw_df: DataFrame) -> DataFrame:
    """Return duplicate transaction IDs and the columns in which their rows differ.

    Duplicates are detected from IDs and row fingerprints. Full rows are compared, by per-column min and max, only
    for the few IDs with multiple versions. Hot keys use a broadcast join so their rows are aggregated map-side.
    """
    counts_df = count_total_and_distinct_rows(
        raw_df, transaction_id=col("transaction_id")
    ).withColumnRenamed("line_count", "version_count")
    duplicates_df = materialize(counts_df.where("row_count > 1"), "repeated")

    column_diff_sql = ", ".join(
        f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in raw_df.columns
    )
    differing_columns = expr(f"concat_ws(',', {column_diff_sql})").alias(
        "differing_columns"
    )
    conflicting_keys_df = materialize(
        duplicates_df.where("version_count > 1"), "conflicting"
    )
    key_dfs = [conflicting_keys_df]
    if (
        hot_keys_df := hot_keys(
            conflicting_keys_df.select("transaction_id", "row_count"), raw_df.count()
        )
    ) is not None:
        non_skewed_df, skewed_df = (
            conflicting_keys_df.join(hot_keys_df, "transaction_id", how)
            for how in ("anti", "semi")
        )
        key_dfs = [non_skewed_df, broadcast(skewed_df)]
    conflict_dfs = (
        raw_df.join(keys_df, "transaction_id")
        .groupBy(duplicates_df.columns)
        .agg(differing_columns)
        for keys_df in key_dfs
    )
    return union_all(
        [
            duplicates_df.where("version_count = 1").withColumn(
                "differing_columns", lit("")
            ),
            *conflict_dfs,
        ]
    )
