"""Row numbers and running sums over groups of any size.

A window sorts each group in one task, which fails for a hot key such as the shared counter account, or when ranking all
products. Large groups are therefore split into blocks at sampled boundaries, the window runs per group and block, and
each block is offset by the totals of the group's preceding blocks. The sample only affects load balancing: the result
does not depend on which keys are sampled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    dense_rank,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    rank,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillmart.operators.dedupe import row_hash
from tillmart.operators.frames import (
    add_codegen_barrier,
    with_optimizer_barrier,
    join_null_safe,
)
from tillmart.operators.shuffles import (
    PackedTexts,
    build_codebooks,
    repartition_by_keys,
    estimate_tasks_for_lines,
)
from tillmart.sources.workspace import LINES_CODEC, materialize

BLOCK_ROWS = 100_000

# Tables below MIN_BLOCKS are not worth sampling; tables that would exceed MAX_BLOCKS get larger blocks.
MIN_BLOCKS = 4
MAX_BLOCKS = 2**16

# Each block spans this many sampled keys, which evens out block sizes.
SAMPLES_PER_BLOCK = 8


def with_running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    terms: Mapping[str, Column],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each of ``terms``. A term of 1 gives row numbers.

    ``order_by`` must have no ties. It sorts ascending with nulls first; negate a number to sort it descending.
    ``df`` is read several times and should be materialized.
    """

    def add_window_sums(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return input_df.withColumns(
            {name: F.sum(zeroifnull(term)).over(window) for name, term in terms.items()}
        )

    boundaries = _Cuts.of_large_groups(df, df.count(), group_by, order_by, block_rows)
    if boundaries is None:
        return add_window_sums(df, *group_by)
    block_sums_df = add_window_sums(boundaries.with_block(df), *group_by, "_block")
    return boundaries.carry_over(
        block_sums_df, boundaries.with_block(boundaries.in_cut_groups(df)), terms
    )


def number_distinct_rows(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    block_rows: int = BLOCK_ROWS,
    column_groups: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Return ``columns`` of every distinct row, with its 1-based row number within its group as ``output_col``.

    Ties in ``order_by`` are broken by row content. This makes the numbering deterministic and puts duplicates
    next to each other, so a single shuffle both numbers and deduplicates the rows.

    Full rows are read once. The numbered blocks are materialized, so computing their sizes, or anything else the
    caller derives from the result, only scans the columns involved. Each task writes its rows sorted by the first
    column of ``order_by``.

    ``column_groups`` lists correlated string columns. Their frequent value combinations are dictionary-encoded
    for the shuffle and sort.
    """
    keys = [*group_by, *order_by]
    payload_cols = [column for column in columns if column not in keys]
    row_count = df.count()

    hashed_df = df.select(*keys, row_hash(df).alias("_hash"), *payload_cols)
    codebooks = build_codebooks(df.select(*payload_cols), row_count, column_groups)
    for codebook in codebooks:
        hashed_df = codebook.encode(hashed_df)
    packer = PackedTexts.of(hashed_df, but=keys)
    packed_df = packer.pack(hashed_df)
    packed_df = packed_df.select(
        *keys, "_hash", struct(*packed_df.drop(*keys, "_hash").columns).alias("_others")
    )

    def deduplicate_and_number(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            *order_by, "_hash", "_others"
        )
        is_first_occurrence = row_number().over(window) == rank().over(window)
        repartitioned_df = repartition_by_keys(
            input_df, partition_cols, estimate_tasks_for_lines(row_count)
        )
        numbered_df = repartitioned_df.withColumns(
            {output_col: dense_rank().over(window), "_is_first": is_first_occurrence}
        ).where("_is_first")
        sorted_df = numbered_df.sortWithinPartitions(order_by[0]).select(
            *partition_cols, *order_by, "_others.*", output_col
        )
        unpacked_df = packer.unpack(sorted_df)
        for codebook in codebooks:
            unpacked_df = codebook.decode(unpacked_df)
        return materialize(unpacked_df, "numbered", LINES_CODEC)

    boundaries = _Cuts.of_large_groups(
        df, row_count, group_by, [*map(col, order_by)], block_rows
    )
    if boundaries is None:
        return deduplicate_and_number(packed_df, *group_by).selectExpr(
            *columns, output_col
        )
    # A boundary cannot separate identical rows, so large runs of duplicates are first collapsed map-side.
    blocks_df = boundaries.with_block(
        (
            packed_df.distinct()
            if boundaries.meet_ties
            else add_codegen_barrier(packed_df)
        ),
        "_hash",
    )
    numbered_blocks_df = deduplicate_and_number(blocks_df, *group_by, "_block")
    return boundaries.carry_over(
        numbered_blocks_df,
        boundaries.in_cut_groups(numbered_blocks_df),
        {output_col: lit(1)},
    ).selectExpr(*columns, output_col)


@dataclass(frozen=True)
class _Cuts:
    """Block boundaries for large groups. ``table`` has one row with a sorted array of ``count`` boundary keys.

    The table is materialized so that every reader and retried task sees the same boundaries. ``meet_ties`` is true
    if any boundary falls within a run of rows that tie on all ordering columns.
    """

    groups: Sequence[str]
    order: Sequence[Column]
    table: DataFrame
    count: int
    meet_ties: bool

    @classmethod
    def of_large_groups(
        cls,
        df: DataFrame,
        row_count: int,
        group_by: Sequence[str],
        order_by: Sequence[Column],
        block_rows: int,
    ) -> "_Cuts | None":
        """Compute boundaries from a sample of the keys, or return ``None`` if no group is much larger than a block."""
        if row_count < MIN_BLOCKS * block_rows:
            return None
        sample_size = SAMPLES_PER_BLOCK * min(
            row_count // block_rows + 1, MAX_BLOCKS // 2
        )
        # Ties are broken by a hash, so arbitrary numbers split them as evenly as sampled hashes would.
        sort_key = _place(
            group_by, order_by, xxhash64(monotonically_increasing_id())
        ).alias("place")
        sample_df = df.sample(min(1.0, sample_size / row_count), seed=0).select(
            sort_key
        )

        window = Window.partitionBy("place.group").orderBy("place.order")
        boundaries_df = materialize(
            sample_df.withColumns(
                {"number": row_number().over(window), "rank": rank().over(window)}
            )
            .where(col("number") % SAMPLES_PER_BLOCK == 0)
            .selectExpr(
                "sort_array(collect_list(place)) AS places",
                "any(rank < number) AS meet_ties",
            ),
            "cuts",
        )
        count, has_ties = boundaries_df.select(
            array_size("places"), "meet_ties"
        ).first()
        return (
            cls(group_by, order_by, boundaries_df.select("places"), count, has_ties)
            if count
            else None
        )

    def in_cut_groups(self, df: DataFrame) -> DataFrame:
        """Filter to the groups that are split into blocks. At most ``MAX_BLOCKS`` such groups are broadcast."""
        if not self.groups:
            return df
        split_groups_df = self.table.selectExpr("inline(places.group)").distinct()
        return join_null_safe(df, broadcast(split_groups_df), self.groups, "left_semi")

    def with_block(self, df: DataFrame, tie_breaker: str = "0L") -> DataFrame:
        """Add ``_block``, the number of boundaries at or before the row. ``tie_breaker`` names a hash column."""
        boundaries = self.table.scalar()
        block, sort_key = col("_block"), col("_place")
        df = df.withColumns(
            {
                "_place": _place(self.groups, self.order, expr(tie_breaker)),
                "_block": lit(0),
            }
        )
        # Binary search. One projection per step keeps it in generated code; a lambda would be interpreted.
        for power in reversed(range(self.count.bit_length())):
            candidate = block + 2**power
            df = df.withColumn(
                "_block",
                when(get(boundaries, candidate - 1) <= sort_key, candidate).otherwise(
                    block
                ),
            )
        # Without a barrier, the optimizer inlines the projections into filters and join keys, tripling them per step.
        return df.withColumn("_block", with_optimizer_barrier(block)).drop("_place")

    def carry_over(
        self, df: DataFrame, source_df: DataFrame, terms: Mapping[str, Column]
    ) -> DataFrame:
        """Offset the ``terms`` columns of ``df`` by their sums over the preceding blocks of ``source_df``."""
        keys = [*self.groups, "_block"]
        preceding_blocks = (
            Window.partitionBy(*self.groups)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets_df = (
            source_df.groupBy(keys)
            .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
            .select(
                *keys,
                struct(
                    *(F.sum(name).over(preceding_blocks).alias(name) for name in terms)
                ).alias("_carried"),
            )
        )
        # The broadcast holds at most two rows per boundary, and there are at most MAX_BLOCKS boundaries.
        return (
            join_null_safe(df, broadcast(offsets_df), keys, "left")
            .withColumns(
                {name: col(name) + zeroifnull(f"_carried.{name}") for name in terms}
            )
            .drop("_block", "_carried")
        )


def _place(
    group_by: Sequence[str], order_by: Sequence[Column], tie_breaker: Column
) -> Column:
    """Build a composite sort key from the group, the ordering columns and the tie-breaker."""
    order_key = struct(
        *(column.alias(f"part_{i}") for i, column in enumerate(order_by))
    )
    group_key = struct(*group_by) if group_by else lit(True)
    return struct(
        group_key.alias("group"),
        order_key.alias("order"),
        tie_breaker.alias("tie_break"),
    )
