"""Measure definitions and the shared aggregation that computes them.

A *total* is an exact sum or distinct count over lines. A *measure* is a reported metric derived from totals.
Each is defined once here, so marts, filtered views, bulk queries and streams stay consistent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    expr,
    lit,
    posexplode,
    zeroifnull,
)

from tillmart.functions.features import given_away
from tillmart.functions.numbers import flag, mean, average_or_zero, percent
from tillmart.functions.rules import (
    Rule,
    derive_columns,
    get_source_columns,
    deduplicate,
)
from tillmart.operators.frames import union_all
from tillmart.operators.sales import Sales
from tillmart.operators.shuffles import repartition_by_keys, estimate_tasks_for_ids

# Totals that sum a per-line expression. Any other sales column can be summed under its own name.
ADDITIVE_TERMS: dict[str, Rule] = {
    "line_count": lambda: lit(1),
    "revenue": lambda sales_amount: sales_amount,
    "units_sold": lambda quantity: quantity,
    "discount_amount": given_away,
    "returned_lines": lambda is_returned: is_returned,
    "discounted_lines": lambda has_discount: has_discount,
    "profitable_lines": lambda is_profitable: is_profitable,
    "rating_sum": lambda customer_rating: customer_rating,
    "rating_count": lambda customer_rating: flag(customer_rating.isNotNull()),
    "days_sum": lambda delivery_days: delivery_days,
    "days_count": lambda delivery_days: flag(delivery_days.isNotNull()),
    "price_sum": lambda unit_price: unit_price,
    "price_count": lambda unit_price: flag(unit_price.isNotNull()),
}

# Totals that count the distinct values of an ID column. They are not additive across groups.
DISTINCT_COUNT_COLUMNS = {
    "orders_count": "order_id",
    "transaction_count": "transaction_id",
    "customers_count": "customer_id",
}

# A measure uses ``overall_x`` to reference the grand total of ``x`` across all groups.
OVERALL_PREFIX = "overall_"

# Counts are reported under their own names and need no entry.
MEASURES: dict[str, Rule] = {
    "revenue": lambda revenue: revenue.cast("double"),
    "profit": lambda profit: profit.cast("double"),
    "discount_amount": lambda discount_amount: discount_amount.cast("double"),
    "profit_margin_pct": lambda profit, revenue: percent(profit, revenue),
    "aov": lambda revenue, orders_count: average_or_zero(revenue, orders_count),
    "lines_per_order": lambda transaction_count, orders_count: average_or_zero(
        transaction_count, orders_count
    ),
    "return_rate_pct": lambda returned_lines, line_count: percent(
        returned_lines, line_count
    ),
    "discount_frequency_pct": lambda discounted_lines, line_count: percent(
        discounted_lines, line_count
    ),
    "profitable_orders_pct": lambda profitable_lines, line_count: percent(
        profitable_lines, line_count
    ),
    "avg_rating": lambda rating_sum, rating_count: mean(rating_sum, rating_count),
    "avg_delivery_days": lambda days_sum, days_count: mean(days_sum, days_count),
    "avg_unit_price": lambda price_sum, price_count: mean(price_sum, price_count),
    "pct_of_total_revenue": lambda revenue, overall_revenue: percent(
        revenue, overall_revenue
    ),
    "share_of_transactions_pct": lambda transaction_count, overall_transaction_count: (
        percent(transaction_count, overall_transaction_count)
    ),
    # The headline KPIs report 0 rather than null when there are no values to average.
    "average_rating": lambda rating_sum, rating_count: zeroifnull(
        mean(rating_sum, rating_count)
    ),
    "average_delivery_days": lambda days_sum, days_count: zeroifnull(
        mean(days_sum, days_count)
    ),
    "average_customer_spend": lambda revenue, customers_count: average_or_zero(
        revenue, customers_count
    ),
    "total_cost": lambda cost_amount: cost_amount.cast("double"),
}

# Aliases that the dashboard uses for the same measures.
MEASURES |= {
    "total_revenue": MEASURES["revenue"],
    "returned_value": MEASURES["revenue"],
    "total_profit": MEASURES["profit"],
    "overall_profit_margin_pct": MEASURES["profit_margin_pct"],
    "average_order_value": MEASURES["aov"],
    "avg_days": MEASURES["avg_delivery_days"],
    "total_orders": lambda orders_count: orders_count,
    "total_transactions": lambda transaction_count: transaction_count,
    "total_customers": lambda customers_count: customers_count,
    "customer_count": lambda customers_count: customers_count,
    "total_units_sold": lambda units_sold: units_sold,
    "count": lambda line_count: line_count,
    "return_count": lambda line_count: line_count,
}


def get_required_totals(measure_names: Sequence[str]) -> list[str]:
    """Return the totals needed to compute the given measures."""
    return deduplicate(
        name.removeprefix(OVERALL_PREFIX)
        for name in get_source_columns(measure_names, MEASURES)
    )


def get_required_overall_totals(measure_names: Sequence[str]) -> list[str]:
    """Return the grand totals (across all groups) needed to compute the given measures."""
    return [
        name.removeprefix(OVERALL_PREFIX)
        for name in get_source_columns(measure_names, MEASURES)
        if name.startswith(OVERALL_PREFIX)
    ]


def get_required_columns(total_names: Sequence[str]) -> list[str]:
    """Return the sales columns needed to compute the given totals."""
    return get_source_columns(
        [DISTINCT_COUNT_COLUMNS.get(name, name) for name in total_names], ADDITIVE_TERMS
    )


def measures(*names: str) -> list[Column]:
    """Build the column expressions that compute the named measures from a DataFrame of totals."""
    return derive_columns(names, MEASURES)


def build_additive_terms(*names: str) -> list[Column]:
    """Build the expressions for a clean line's contribution to each additive total."""
    return derive_columns(names, ADDITIVE_TERMS)


def build_sum_exprs(*columns: str) -> list[Column]:
    """Build sum aggregates that keep their column names; an empty sum is 0."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def sum_by_keys(
    df: DataFrame, keys: Sequence[str | Column], columns: Sequence[str]
) -> DataFrame:
    """Sum ``columns``, grouped by ``keys``."""
    return df.groupBy(*keys).agg(*build_sum_exprs(*columns))


def with_share(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Add ``share_pct``: ``value_col`` as a percentage of its sum per ``group_col``, which must have low cardinality.

    Unlike a window, the broadcast join scales to any number of rows per group, as with free-text reasons.
    ``df`` is read twice and should be materialized.
    """
    group_totals = df.groupBy(group_col).agg(F.sum(value_col).alias("_whole"))
    share = percent(col(value_col), col("_whole"))
    return (
        df.join(broadcast(group_totals), group_col)
        .withColumn("share_pct", share)
        .drop("_whole")
    )


def split_totals(names: Sequence[str]) -> tuple[list[str], list[str]]:
    """Split ``names`` into additive totals and distinct counts."""
    return [name for name in names if name not in DISTINCT_COUNT_COLUMNS], [
        name for name in names if name in DISTINCT_COUNT_COLUMNS
    ]


def unpivot_ids(
    df: DataFrame, keys: Sequence[str | Column], count_names: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per non-null ``id``, with ``keys`` and ``kind``, the index of its total in ``count_names``."""
    ids = posexplode(
        array(*(DISTINCT_COUNT_COLUMNS[name] for name in count_names))
    ).alias("kind", "id")
    return df.select(*keys, ids).where("id IS NOT NULL")


def unpivot_and_repartition_ids(
    sales: Sales,
    df: DataFrame,
    keys: Sequence[str | Column],
    count_names: Sequence[str],
    uses: int = 1,
) -> DataFrame:
    """Apply :func:`unpivot_ids` to sales rows, partitioned for grouping by ``id`` and other keys in bounded memory.

    Large inputs are repartitioned by ID, with partitions sized for each row to expand into ``uses`` rows. Only
    hot IDs are deduplicated beforehand, so that their duplicates do not all end up in one task.
    """
    unpivoted = unpivot_ids(df, keys, count_names)
    num_partitions = estimate_tasks_for_ids(
        sales.census.row_count * len(count_names) * uses
    )
    if num_partitions <= 1:
        return unpivoted
    id_columns = [DISTINCT_COUNT_COLUMNS[name] for name in count_names]
    if hot_ids := sales.census.hot_values(*id_columns):
        is_hot = col("id").isin(hot_ids)
        hot_id_rows = df.where(
            array_contains(
                array(*(col(column).isin(hot_ids) for column in id_columns)), True
            )
        )
        unpivoted = unpivoted.where(~is_hot).union(
            unpivot_ids(hot_id_rows, keys, count_names).where(is_hot).distinct()
        )
    return repartition_by_keys(unpivoted, ["id"], num_partitions)


def build_count_terms(
    count_names: Sequence[str], weight: str | int = 1
) -> list[Column]:
    """Build the expressions for an unpivoted ID's contribution to each distinct count; ``weight`` may name a column."""
    return [
        expr(f"if(kind = {kind}, {weight}, NULL) AS {name}")
        for kind, name in enumerate(count_names)
    ]


def totals(sales: Sales, keys: Sequence[str], total_names: Sequence[str]) -> DataFrame:
    """Compute the given totals, grouped by ``keys``. With no keys, always return one row.

    Sums and distinct counts use separate branches. Only the sums need deduplicated lines, and only the IDs are
    shuffled for the counts. Both branches spread a skewed group across all tasks and pre-aggregate it there.
    """
    sum_names, count_names = split_totals(total_names)
    amounts, ids = sales.lines_and_occurrences(
        keys, get_required_columns(sum_names), get_required_columns(count_names)
    )
    term_dfs = []
    if sum_names:
        term_dfs.append(amounts.select(*keys, *build_additive_terms(*sum_names)))
    if count_names:
        term_dfs.append(
            unpivot_and_repartition_ids(sales, ids, keys, count_names)
            .distinct()
            .select(*keys, *build_count_terms(count_names))
        )
    return sum_by_keys(union_all(term_dfs), keys, total_names)


def get_required_overall_counts(measure_names: Sequence[str]) -> list[str]:
    """Return the overall distinct counts that the measures need, which cannot be derived from per-group counts."""
    return split_totals(get_required_overall_totals(measure_names))[1]


def compute_measures(
    totals_df: DataFrame,
    overall_counts: DataFrame | None,
    keys: Sequence[str],
    measure_names: Sequence[str],
) -> DataFrame:
    """Compute the given measures from per-group totals and, if needed, the single-row ``overall_counts``."""
    for name in get_required_overall_totals(measure_names):
        if name in DISTINCT_COUNT_COLUMNS:
            grand_total = overall_counts.select(name).scalar()
        else:
            # The unpartitioned window is safe: it covers only a few aggregated rows, one per chart slice.
            grand_total = F.sum(name).over(Window.partitionBy())
        totals_df = totals_df.withColumn(OVERALL_PREFIX + name, grand_total)
    return totals_df.select(*keys, *measures(*measure_names))


def summarize(
    sales: Sales, keys: Sequence[str], measure_names: Sequence[str]
) -> DataFrame:
    """Compute the given measures, grouped by ``keys``. With no keys, always return one row."""
    count_names = get_required_overall_counts(measure_names)
    overall_counts = totals(sales, [], count_names) if count_names else None
    return compute_measures(
        totals(sales, keys, get_required_totals(measure_names)),
        overall_counts,
        keys,
        measure_names,
    )
