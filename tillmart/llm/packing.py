"""Pack document pieces into training sequences, using exact complements first and then best-fit decreasing.

Pieces of equal length are interchangeable, so a single global plan is built from the length histogram, which has at
most ``capacity`` rows. Each piece is then assigned a slot in the plan by its rank among pieces of the same length.
"""

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillmart.llm.packing_plan import PackingPattern, plan_sequences
from tillmart.llm.tokenizing import SEQUENCE_TOKENS
from tillmart.sources.workspace import materialize

SLOTS_SCHEMA = "length long, first_rank long, stop_rank long, copies long, first_sequence long, first_offset long"


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add or overwrite each piece's ``sequence_id`` and ``offset`` in that sequence. Both start at 0 and leave no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``, as produced by ``tokenize_into_pieces``. It is
    materialized and shuffled once with all its columns. Duplicate rows each get their own position. Raises
    ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    counts = dict(
        pieces.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}.")
    slots_df = spark.createDataFrame(
        _build_slots(plan_sequences(counts, capacity)), SLOTS_SCHEMA
    ).coalesce(1)

    # The plan is safe to broadcast: it has at most a few patterns per length, regardless of corpus size.
    assigned_df = (
        _rank_within_length(pieces)
        .join(broadcast(slots_df), "length")
        .where("rank >= first_rank AND rank < stop_rank")
    )
    return assigned_df.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``n_tokens`` and the ``pieces`` metadata for attention masking."""
    piece_metadata = struct("offset", "length", "doc_id", "piece").alias("piece")
    parts = sort_array(collect_list(struct(piece_metadata, "ids"))).alias("parts")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences_df.select(
        "sequence_id", ids.alias("ids"), "n_tokens", col("parts.piece").alias("pieces")
    )


def _build_slots(patterns: list[PackingPattern]) -> list[tuple]:
    """Build one row per pattern and length, with the rank range of its pieces and their starting sequence and offset."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for piece_counts, num_sequences in patterns:
        offset = 0
        for length, copies in piece_counts.items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + copies * num_sequences,
                    copies,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += copies * num_sequences
            offset += copies * length
        first_sequence += num_sequences
    return slots


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Return each piece as a ``row`` struct with its zero-based ``rank`` among pieces of the same length.

    Lengths can be heavily skewed, so each is salted across all partitions. Cumulative counts per salt provide the
    rank offsets.
    """
    num_salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = pmod(xxhash64("doc_id", "piece"), lit(num_salts))
    salted_df = pieces.select("length", salt.alias("salt"), struct("*").alias("row"))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    offsets_df = (
        salted_df.groupBy("length", "salt")
        .count()
        .select("length", "salt", rank_offset.alias("before"))
    )
    local_rank = (
        row_number().over(
            Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    return salted_df.join(offsets_df, ["length", "salt"]).select(
        "length", "row", (col("before") + local_rank).alias("rank")
    )
