"""Global Kneser-Ney counts for the n-grams of every block, computed without pruning or broadcasting.

There is one shuffle per n-gram length, longest first. Each block pre-aggregates its n-grams and hash-partitions the
partial counts (``reports``) across shards, so frequent n-grams do not cause skew. Each shard sums them and returns
the global counts (``answers``) in the order each block sent them, so the results need no join keys. It also assigns
one owner block to each n-gram. At the next lower length, only the owner counts an n-gram towards its suffix and its
context, which turns distinct counts into plain sums.

Each row holds the counts for one (block, shard) pair, packed as bytes. With n distinct n-grams, the probability that
a given n-gram has a hash collision is n / 2 ** 64.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillmart.llm.arrays import (
    from_binary,
    sizes_to_offsets,
    run_start_mask,
    sort_with_indices,
    to_binary,
)
from tillmart.llm.scratch import materialize_with_shuffle_cleanup
from tillmart.llm.token_blocks import TokenBlock

COUNTS_SCHEMA = "block long, shard long, small binary, large binary"
PARTIAL_COUNTS_SCHEMA = f"{COUNTS_SCHEMA}, keys binary"
GLOBAL_COUNTS_SCHEMA = (
    f"{COUNTS_SCHEMA}, owned binary, seen long, once long, twice long, mass long"
)

# Count types stored per n-gram. Highest-order n-grams have only the first, and only unigrams have the last.
#   ADJUSTED     raw count at the highest order, otherwise the number of distinct preceding words
#   FOLLOWERS    number of distinct following words
#   SURPLUS      sum of the adjusted counts of those continuations, minus FOLLOWERS
#   OCCURRENCES  raw count
ADJUSTED, FOLLOWERS, SURPLUS, OCCURRENCES = range(4)
OVERFLOW_MARKER = 255


def count_ngrams(blocks: DataFrame, order: int, shards: int) -> DataFrame:
    """Compute and materialize each block's global n-gram counts for every ``length`` from 1 to ``order``.

    When summed by length, ``seen`` is the number of distinct training n-grams, ``once`` and ``twice`` are the numbers
    with an adjusted count of 1 and 2, and ``mass`` is the total adjusted count.
    """

    def emit_highest_order_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = TokenBlock(batch.slice(row, 1), order)
                yield from _emit_partial_counts(
                    block, order, [block.grams[order].train_count], shards
                ).to_batches()

    def aggregate_counts(reports: DataFrame, length: int) -> DataFrame:
        counts_df = reports.groupBy("shard").applyInArrow(
            _aggregate_partial_counts, GLOBAL_COUNTS_SCHEMA
        )
        return materialize_with_shuffle_cleanup(
            counts_df.withColumn("length", lit(length)), "ngram-counts"
        )

    all_counts_df = counts_df = aggregate_counts(
        blocks.mapInArrow(emit_highest_order_counts, PARTIAL_COUNTS_SCHEMA), order
    )
    for length in range(order - 1, 0, -1):
        counts_df = aggregate_counts(
            map_blocks(
                blocks,
                counts_df,
                partial(_emit_lower_order_counts, length, shards),
                PARTIAL_COUNTS_SCHEMA,
            ),
            length,
        )
        all_counts_df = all_counts_df.union(counts_df)
    return all_counts_df


def map_blocks(blocks: DataFrame, answers: DataFrame, func, schema: str) -> DataFrame:
    """Cogroup each block's row with its global counts in ``answers`` and apply ``func`` to the pair."""
    cogrouped = blocks.groupBy("block").cogroup(answers.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, global_counts: func(block, global_counts), schema
    )


def read_global_counts(
    block: TokenBlock, length: int, answers: pa.Table, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's global n-gram counts, one row per count type, and the indices of the n-grams it owns."""
    answers = answers.sort_by("shard")
    _, sort_indices = sort_with_indices(_hash_to_shard(block.hashes(length), shards))
    totals = _unpack_counts(answers).reshape(len(sort_indices), -1).T
    counts = np.empty(totals.shape, np.int64)
    for count_type, values in enumerate(totals):
        counts[count_type][sort_indices] = values
    return counts, sort_indices[from_binary(answers["owned"], bool)[0]]


def _hash_to_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).view(
        np.int64
    )


def _emit_partial_counts(
    block: TokenBlock, length: int, counts: list[np.ndarray], shards: int
) -> pa.Table:
    hashes = block.hashes(length)
    shard_ids, sort_indices = sort_with_indices(_hash_to_shard(hashes, shards))
    run_starts = np.flatnonzero(run_start_mask(shard_ids))
    offsets = np.append(run_starts, len(sort_indices))
    grouping_columns = {
        "block": np.full(len(run_starts), block.id),
        "shard": shard_ids[run_starts],
    }
    packed_counts = _pack_counts([values[sort_indices] for values in counts], offsets)
    return pa.table(
        {
            **grouping_columns,
            **packed_counts,
            "keys": to_binary(hashes[sort_indices], offsets),
        }
    )


def _emit_lower_order_counts(
    length: int, shards: int, row: pa.Table, answers: pa.Table
) -> pa.Table:
    block = TokenBlock(row, length + 1)
    higher_order = block.grams[length + 1]
    num_ngrams = len(block.grams[length].word)
    counts, owned_indices = read_global_counts(block, length + 1, answers, shards)
    owned_indices = np.sort(owned_indices)
    partial_counts = [
        np.bincount(higher_order.suffix[owned_indices], minlength=num_ngrams),
        np.bincount(higher_order.context[owned_indices], minlength=num_ngrams),
        np.bincount(
            higher_order.context[owned_indices],
            counts[ADJUSTED][owned_indices] - 1,
            num_ngrams,
        ).astype(np.int64),
    ]
    return _emit_partial_counts(
        block,
        length,
        (
            [*partial_counts, block.grams[1].train_count]
            if length == 1
            else partial_counts
        ),
        shards,
    )


def _aggregate_partial_counts(reports: pa.Table) -> pa.Table:
    keys, offsets = from_binary(reports["keys"], np.uint64)
    sorted_keys, sort_indices = sort_with_indices(keys)
    run_starts = np.flatnonzero(run_start_mask(sorted_keys))
    owner_indices = np.empty(len(keys), np.int64)
    owner_indices[sort_indices] = np.repeat(
        sort_indices[run_starts], np.diff(run_starts, append=len(keys))
    )
    # Accumulate each n-gram's counts at the index of its owner's entry. Double-precision sums are exact up to 9e15.
    sums = [
        np.bincount(owner_indices, values, len(keys))
        for values in _unpack_counts(reports).reshape(len(keys), -1).T
    ]

    adjusted = sums[ADJUSTED].astype(np.int64)
    stats = {
        "seen": adjusted > 0,
        "once": adjusted == 1,
        "twice": adjusted == 2,
        "mass": adjusted,
    }
    return pa.table(
        {
            "block": reports["block"],
            "shard": reports["shard"],
            **_pack_counts(
                [values[owner_indices].astype(np.int64) for values in sums], offsets
            ),
            "owned": to_binary(adjusted > 0, offsets),
            **{
                name: np.diff(sizes_to_offsets(values)[offsets])
                for name, values in stats.items()
            },
        }
    )


def _pack_counts(counts: list[np.ndarray], offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode each count as one byte in ``small``, storing the few that overflow as int64 in ``large``."""
    values = np.stack(counts, axis=1).ravel()
    offsets = offsets.astype(np.int64) * len(counts)
    overflow_indices = np.flatnonzero(values >= OVERFLOW_MARKER)
    return {
        "small": to_binary(
            np.minimum(values, OVERFLOW_MARKER).astype(np.uint8), offsets
        ),
        "large": to_binary(
            values[overflow_indices].astype(np.int64),
            np.searchsorted(overflow_indices, offsets),
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    small_counts = from_binary(rows["small"])[0]
    values = small_counts.astype(np.int64)
    values[small_counts == OVERFLOW_MARKER] = from_binary(rows["large"], np.int64)[0]
    return values
