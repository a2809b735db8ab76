"""Compute totals for several groupings of the same lines without a separate scan per grouping.

One aggregation computes all sums, and one per ID column computes its distinct counts. ``GROUPING SETS`` would shuffle
every ID column for every grouping, with each row carrying all keys and sums. Here each ID is shuffled once, with only
the keys (or key hashes) of the groupings that count it, and each grouping can have its own filter.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, get, lit

from tillmart.functions.numbers import to_cents, from_cents
from tillmart.functions.rules import Rule, deduplicate
from tillmart.operators.frames import union_all
from tillmart.operators.measures import (
    sum_by_keys,
    get_required_columns,
    unpivot_and_repartition_ids,
    build_additive_terms,
    split_totals,
)
from tillmart.operators.sales import Sales
from tillmart.schema import MONEY_TYPE
from tillmart.sources.workspace import materialize


@dataclass(frozen=True)
class Grouping:
    """The group-by ``keys`` and filter ``conditions`` of one aggregation."""

    keys: tuple[str, ...]
    conditions: tuple[Rule, ...] = ()


def aggregate_groupings(
    sales: Sales, totals_by_grouping: Mapping[Grouping, Sequence[str]]
) -> dict[Grouping, DataFrame]:
    """Return the keys and requested totals of each grouping. All are computed eagerly and materialized together.

    IDs are counted by group hash, which is cheaper to shuffle and compare than the group keys. The counts are
    still exact: on a hash collision, all groups are recomputed using their keys.
    """

    def materialize_totals(by_hash: bool) -> DataFrame:
        return materialize(
            _aggregate_stacked_groupings(
                sales, totals_by_grouping, by_hash
            ).sortWithinPartitions("level"),
            "totals",
        )

    totals_df = materialize_totals(by_hash=True)
    if (
        "group_hash" in totals_df.columns
        and not totals_df.groupBy("group_hash").count().where("count > 1").isEmpty()
    ):
        totals_df = materialize_totals(by_hash=False)
    key_types = dict(
        sales.occurrences(
            *(key for grouping in totals_by_grouping for key in grouping.keys)
        ).dtypes
    )

    def extract_grouping(level: int, grouping: Grouping) -> DataFrame:
        level_df = totals_df.where(col("level") == level)
        key_exprs = [
            f"CAST(key_{index} AS {key_types[key]}) AS {key}"
            for index, key in enumerate(grouping.keys, 1)
        ]
        return (
            level_df.selectExpr(*key_exprs, *totals_by_grouping[grouping])
            if key_exprs
            else sum_by_keys(level_df, [], totals_by_grouping[grouping])
        )

    return {
        grouping: extract_grouping(level, grouping)
        for level, grouping in enumerate(totals_by_grouping)
    }


def aggregate_by_level(
    sales: Sales, levels: Mapping[str, Sequence[str]], total_names: Sequence[str]
) -> DataFrame:
    """Compute the totals for each named ``level``, with its keys as strings in ``key_1``, ``key_2`` and so on."""
    stacked = _aggregate_stacked_groupings(
        sales, {Grouping(tuple(keys)): total_names for keys in levels.values()}
    )
    return stacked.withColumn("level", get(lit(list(levels)), "level"))


def _group_hash(level: int | str, keys: Sequence[str]) -> str:
    """Build SQL that hashes a group's level and string keys, with null flags because Spark's hashes skip nulls."""
    return f"xxhash64({', '.join([str(level), *(f'isnull({key}), {key}' for key in keys)])})"


def _aggregate_stacked_groupings(
    sales: Sales,
    totals_by_grouping: Mapping[Grouping, Sequence[str]],
    by_hash: bool = False,
) -> DataFrame:
    """Aggregate all groupings into one DataFrame, with each grouping's index as ``level``.

    With ``by_hash``, distinct counts are keyed by an extra ``group_hash`` column, provided sums supply the group keys.
    """
    # Apply conditions shared by all groupings as filters, and add the others as flag columns.
    conditions = deduplicate(
        condition
        for grouping in totals_by_grouping
        for condition in grouping.conditions
    )
    shared_conditions = [
        condition
        for condition in conditions
        if all(condition in grouping.conditions for grouping in totals_by_grouping)
    ]
    filter_flags = {
        f"test_{index}": condition
        for index, condition in enumerate(conditions)
        if condition not in shared_conditions
    }
    sales = sales.where(*shared_conditions).with_columns(**filter_flags)

    key_aliases = [
        f"key_{index + 1}"
        for index in range(max(len(grouping.keys) for grouping in totals_by_grouping))
    ]
    group_columns = ["level", *key_aliases]

    def build_filter_sql(grouping: Grouping) -> str:
        return (
            " AND ".join(
                name
                for name, condition in filter_flags.items()
                if condition in grouping.conditions
            )
            or "true"
        )

    def build_key_exprs(grouping: Grouping) -> list[str]:
        keys_by_alias = dict(zip(key_aliases, grouping.keys))
        return [f"string({keys_by_alias.get(alias, 'NULL')})" for alias in key_aliases]

    def build_group_struct_sql(level: int, grouping: Grouping) -> str:
        """Build SQL for a struct that identifies a line's group, or is null if the grouping filters the line out."""
        fields = [
            f"{level} AS level",
            *(
                f"{expr} AS {alias}"
                for expr, alias in zip(build_key_exprs(grouping), key_aliases)
            ),
        ]
        return f"if({build_filter_sql(grouping)}, struct({', '.join(fields)}), NULL)"

    def explode_groupings(
        df: DataFrame, levels: Mapping[int, Grouping], *value_columns: str
    ) -> DataFrame:
        group_structs = ", ".join(
            build_group_struct_sql(level, grouping)
            for level, grouping in levels.items()
        )
        return df.selectExpr(f"inline(array({group_structs}))", *value_columns).where(
            "level IS NOT NULL"
        )

    def get_key_and_flag_columns(groupings: Iterable[Grouping]) -> list[str]:
        return deduplicate(
            [*(key for grouping in groupings for key in grouping.keys), *filter_flags]
        )

    total_names = deduplicate(
        name
        for grouping_totals in totals_by_grouping.values()
        for name in grouping_totals
    )
    sum_names, count_names = split_totals(total_names)
    key_and_flag_columns = get_key_and_flag_columns(totals_by_grouping)
    amounts, ids = sales.lines_and_occurrences(
        key_and_flag_columns,
        get_required_columns(sum_names),
        get_required_columns(count_names),
    )
    any_grouping_filter = " OR ".join(
        deduplicate(map(build_filter_sql, totals_by_grouping))
    )

    aggregates = []
    if sum_names:
        terms = amounts.where(any_grouping_filter).select(
            *key_and_flag_columns, *build_additive_terms(*sum_names)
        )
        # Each amount is summed once per grouping, and summing integer cents is much faster than summing decimals.
        money_columns = [
            name
            for name, data_type in terms.dtypes
            if name in sum_names and data_type == MONEY_TYPE
        ]
        terms_in_cents = terms.withColumns(
            {name: to_cents(col(name)) for name in money_columns}
        )
        sums = sum_by_keys(
            explode_groupings(
                terms_in_cents, dict(enumerate(totals_by_grouping)), *sum_names
            ),
            group_columns,
            sum_names,
        )
        aggregates.append(
            sums.withColumns({name: from_cents(col(name)) for name in money_columns})
        )

    def get_levels_for_total(name: str) -> dict[int, Grouping]:
        return {
            level: grouping
            for level, grouping in enumerate(totals_by_grouping)
            if name in totals_by_grouping[grouping]
        }

    def count_distinct_by_hash(name: str) -> DataFrame:
        hashes = {
            f"hash_{level}": F.expr(
                f"if({build_filter_sql(grouping)}, {_group_hash(level, build_key_exprs(grouping))}, NULL)"
            )
            for level, grouping in get_levels_for_total(name).items()
        }
        partitioned_ids = unpivot_and_repartition_ids(
            sales,
            ids.where(any_grouping_filter).withColumns(hashes),
            list(hashes),
            [name],
            uses=len(hashes),
        )
        group_members = partitioned_ids.select(
            explode(array(*hashes)).alias("group_hash"), "id"
        ).where("group_hash IS NOT NULL")
        return (
            group_members.distinct().groupBy("group_hash").agg(count("*").alias(name))
        )

    if by_hash and sum_names and count_names:
        counts = sum_by_keys(
            union_all(map(count_distinct_by_hash, count_names)),
            ["group_hash"],
            count_names,
        )
        sums_with_hash = aggregates[0].withColumn(
            "group_hash", F.expr(_group_hash("level", key_aliases))
        )
        return sums_with_hash.join(counts, "group_hash", "left").fillna(0, count_names)

    for name in count_names:
        levels = get_levels_for_total(name)
        partitioned_ids = unpivot_and_repartition_ids(
            sales,
            ids.where(any_grouping_filter),
            get_key_and_flag_columns(levels.values()),
            [name],
            uses=len(levels),
        )
        aggregates.append(
            explode_groupings(partitioned_ids, levels, "id")
            .distinct()
            .groupBy(group_columns)
            .agg(count("*").alias(name))
        )
    return (
        aggregates[0]
        if len(aggregates) == 1
        else sum_by_keys(union_all(aggregates), group_columns, total_names)
    )
