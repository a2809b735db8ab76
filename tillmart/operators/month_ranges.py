"""Exact totals, including distinct counts, for any number of month ranges in one pass over the sales lines.

Distinct counts are not additive across months, and joining lines to ranges would duplicate each line hundreds
of times. However, an id contributes to a range exactly once: in its first month within the range, which is the only
month whose *previous* month for the same id falls before the range. Ids are therefore counted by
``(month, previous_month)``, which reduces every range to a plain sum over those counts.

The resulting index grows with the number of months and labels, not with lines, orders or customers.
"""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    dense_rank,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from tillmart.functions.rules import deduplicate
from tillmart.operators.frames import join_null_safe, union_all
from tillmart.operators.measures import (
    sum_by_keys,
    get_required_columns,
    build_count_terms,
    unpivot_and_repartition_ids,
    build_additive_terms,
    split_totals,
)
from tillmart.operators.sales import Sales
from tillmart.sources.workspace import materialize

# Maps each filter other than the month range to the column it applies to.
FACETS = {"category": "product_category", "channel": "sales_channel"}

# Inclusive bounds of a range of month numbers; null means unbounded.
BOUND_COLUMNS = ("first_month", "last_month")
RANGE_KEYS = (*BOUND_COLUMNS, *FACETS)

# The earliest and latest month in the data, or ``(None, None)`` if there are no lines.
MonthSpan = tuple[int | None, int | None]

# The ``visit`` column bit-packs a scope number and a month. The month takes this many low bits, enough for any year.
MONTH_BITS = 36
MONTH_OFFSET = 2 ** (MONTH_BITS - 1)


def month_span(df: DataFrame) -> MonthSpan:
    return tuple(df.agg(F.min("month"), F.max("month")).first())


def range_index(
    sales: Sales,
    measures: Sequence[str],
    facets: Sequence[str] = (),
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``measures`` by scope, ``month`` and ``previous_month``, and materialize the result.

    A scope combines a value of the ``group_by`` columns with, for each facet, either one value (possibly null) or all
    values, flagged by ``any_<facet>``. Additive measures are stored in the rows where ``previous_month`` is null.
    """
    additive_measures, distinct_measures = split_totals(measures)
    cell_cols = [*(FACETS[facet] for facet in facets), "month"]
    keys = deduplicate([*group_by, *cell_cols])
    index_keys = [*_get_scope_columns(facets), *group_by, "month", "previous_month"]
    amounts_df, ids_df = sales.lines_and_occurrences(
        keys,
        get_required_columns(additive_measures),
        get_required_columns(distinct_measures),
    )
    if distinct_measures and ids_df is amounts_df:
        # The ids are read twice, so materialize these lines to avoid repeating their deduplication.
        amounts_df = ids_df = materialize(ids_df, "range-lines")

    partial_dfs = []
    if additive_measures:
        cells_df = sum_by_keys(
            amounts_df.select(*keys, *build_additive_terms(*additive_measures)),
            keys,
            additive_measures,
        ).withColumn("cell", struct(*cell_cols))
        scopes_sql = f"inline({_cell_scopes_sql(facets)})"
        partial_dfs.append(
            cells_df.selectExpr(
                *group_by,
                scopes_sql,
                "bigint(NULL) AS previous_month",
                *additive_measures,
            )
        )
    if distinct_measures:
        occurrences_df = _count_monthly_occurrences(
            sales, ids_df, distinct_measures, facets, group_by
        )
        partial_dfs.append(
            occurrences_df.select(
                *index_keys, *build_count_terms(distinct_measures, weight="count")
            )
        )
    return materialize(
        sum_by_keys(union_all(partial_dfs), index_keys, measures), "range-index"
    )


def _get_scope_columns(facets: Sequence[str]) -> list[str]:
    return [name for facet in facets for name in (f"any_{facet}", facet)]


def _cell_scopes_sql(facets: Sequence[str]) -> str:
    """Build SQL for an array that pairs the month of the ``cell`` struct with each scope the cell belongs to."""
    facet_options = (
        (
            f"false AS any_{facet}, cell.{FACETS[facet]} AS {facet}",
            f"true AS any_{facet}, string(NULL) AS {facet}",
        )
        for facet in facets
    )
    scopes = (
        f"struct({', '.join([*combination, 'cell.month'])})"
        for combination in product(*facet_options)
    )
    return f"array({', '.join(scopes)})"


def _count_monthly_occurrences(
    sales: Sales,
    df: DataFrame,
    distinct_measures: Sequence[str],
    facets: Sequence[str],
    group_by: Sequence[str],
) -> DataFrame:
    """Count ids by ``kind``, scope, ``month`` and the ``previous_month`` in which they occurred in that scope.

    Scopes are numbered first so that all per-id work runs on integers instead of labels. The scope lookup table
    grows only with the filter options and chart labels, so it is broadcast.
    """
    facet_cols = [FACETS[facet] for facet in facets]
    scope_cols = [*group_by, *_get_scope_columns(facets)]
    label_cols = deduplicate([*group_by, *facet_cols])
    scopes_df = materialize(
        df.select(*label_cols, struct(*facet_cols, lit(0).alias("month")).alias("cell"))
        .distinct()
        .selectExpr(*label_cols, f"inline({_cell_scopes_sql(facets)})")
        .withColumn(
            "scope_no",
            dense_rank().over(Window.orderBy(*scope_cols, "month")).cast("bigint"),
        ),
        "scopes",
    )
    scope_lookup_df = scopes_df.groupBy(*label_cols).agg(
        collect_list("scope_no").alias("numbers")
    )
    packed_exprs = (
        f"zeroifnull(shiftleft(numbers[{i}], {MONTH_BITS}) + {MONTH_OFFSET} + month)"
        for i in range(2 ** len(facets))
    )
    encoded_df = join_null_safe(
        df, broadcast(scope_lookup_df), label_cols, condition=col("month").isNotNull()
    )
    ids_df = unpivot_and_repartition_ids(
        sales,
        encoded_df,
        [array(*map(expr, packed_exprs)).alias("visits")],
        distinct_measures,
    )
    transitions_df = _count_transitions(ids_df).selectExpr(
        "kind",
        "count",
        f"shiftright(visit, {MONTH_BITS}) AS scope_no",
        f"visit % {2**MONTH_BITS} - {MONTH_OFFSET} AS month",
        f"before % {2**MONTH_BITS} - {MONTH_OFFSET} AS previous_month",
    )
    return transitions_df.join(
        broadcast(scopes_df.select("scope_no", *scope_cols).distinct()), "scope_no"
    )


def _count_transitions(ids_df: DataFrame) -> DataFrame:
    """Count ids by ``kind``, packed scope and month (``visit``) and its predecessor in the scope, if any (``before``).

    The set collected per id is bounded by the number of scopes and months, regardless of the id's line count.
    """
    same_scope = f"shiftright(visit, {MONTH_BITS}) = shiftright(before, {MONTH_BITS})"
    return (
        # Ids share a common prefix, so a leading hash lets the sort compare integers instead of whole rows.
        ids_df.groupBy(xxhash64("id"), "id", "kind")
        # Sorting by scope and then month puts each element directly after its predecessor in the same scope.
        .agg(expr("sort_array(flatten(collect_set(visits))) AS visit"))
        .selectExpr("kind", "visit", "array_prepend(visit, 0L) AS before")
        .selectExpr("kind", "inline(arrays_zip(visit, before))")
        .where("visit != before")
        .groupBy(
            "kind", "visit", expr(f"if({same_scope}, before, NULL)").alias("before")
        )
        .count()
    )


def explode_filter_values(facet: str) -> Column:
    """Explode a row into the filter values it matches: its own label, and null for "any"."""
    return explode(array_distinct(array(lit(None), FACETS[facet])))


def in_range(month: Column) -> Column:
    """Check whether the month is within the row's bounds."""
    return month.between(coalesce("first_month", month), coalesce("last_month", month))


def join_by_range(
    df: DataFrame,
    span: MonthSpan,
    facets: Sequence[str],
    compute_results: Callable[[DataFrame], DataFrame],
    how: str = "inner",
) -> DataFrame:
    """Apply ``compute_results`` to the distinct ranges (bounds and ``facets`` values) and join the results to ``df``.

    Ranges are first clamped to ``span``, and those outside it are excluded. This limits the number of ranges per
    scope regardless of the bounds requested. The output rows keep their original bounds.
    """
    join_keys, (earliest, latest) = [*BOUND_COLUMNS, *facets], (
        (1, 0) if span[0] is None else span
    )
    first = greatest("first_month", lit(earliest))
    last = least("last_month", lit(latest))
    clamped_df = df.withColumns(
        {"_asked": struct(*BOUND_COLUMNS), "first_month": first, "last_month": last}
    )
    ranges_df = (
        clamped_df.where("first_month <= last_month").select(join_keys).distinct()
    )
    joined_df = join_null_safe(clamped_df, compute_results(ranges_df), join_keys, how)
    return joined_df.withColumns(
        {bound: col(f"_asked.{bound}") for bound in BOUND_COLUMNS}
    ).drop("_asked")


def join_ranges_to_months(
    ranges_df: DataFrame, monthly_df: DataFrame, facets: Sequence[str]
) -> DataFrame:
    """Join each clamped range to the rows for its scope and months. Using month as a join key reduces scope skew."""
    range_months_df = ranges_df.withColumn("month", explode(sequence(*BOUND_COLUMNS)))
    return join_null_safe(range_months_df, monthly_df, [*facets, "month"])


def join_ranges_to_index(
    ranges_df: DataFrame, index_df: DataFrame, facets: Sequence[str]
) -> DataFrame:
    """Join each clamped range to the index rows that contribute to it. A null facet in a range means any value."""
    for facet in facets:
        index_df = index_df.where(f"any_{facet} OR {facet} IS NOT NULL")
    return join_ranges_to_months(ranges_df, index_df, facets).where(
        "previous_month IS NULL OR previous_month < first_month"
    )


def with_range_totals(
    df: DataFrame, index_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Add the totals for each row's bounds, category and channel, defaulting to 0 where no line matches."""

    def aggregate_ranges(ranges_df: DataFrame) -> DataFrame:
        return sum_by_keys(
            join_ranges_to_index(ranges_df, index_df, list(FACETS)),
            RANGE_KEYS,
            measures,
        )

    totals_df = join_by_range(
        df, month_span(index_df), list(FACETS), aggregate_ranges, "left"
    )
    return totals_df.withColumns({name: zeroifnull(name) for name in measures})
