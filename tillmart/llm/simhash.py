"""Near-duplicate detection using SimHash and multi-index hashing.

Each fingerprint (Charikar, STOC 2002) is split into segments, and each segment keys one hash table. Two similar
fingerprints must be within a smaller Hamming distance in at least one segment, so probing a small Hamming ball around
each segment finds every candidate (Norouzi, Punjani and Fleet, CVPR 2012). Candidates are then verified on the full
fingerprint. Hash table lookups are implemented as equi-joins.

Fingerprints are deduplicated before the search, and those in oversized buckets probe their full 64-bit Hamming ball
instead of being compared pairwise. This bounds the work per fingerprint without missing any pairs.
"""

from functools import partial
from itertools import repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
)

from tillmart.llm.arrays import to_utf8_bytes
from tillmart.llm.columns import apply_text_udf, with_struct_fields
from tillmart.operators.components import connected_components
from tillmart.operators.hot_keys import salted_lookup
from tillmart.sources.workspace import materialize

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace ``fingerprint``, the bitwise majority of the XXH64 hashes of all shingles in ``text``.

    Text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts, and ties give a 0
    bit. A text shorter than a shingle is treated as one shingle. Null texts and texts with no words get fingerprint 0.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            partial(_compute_fingerprints, shingle_words=shingle_words),
            "fingerprint long",
        ),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row, including duplicate rows.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits; texts with no words get no
    special treatment. ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    """
    fingerprinted = materialize(
        with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop("text"),
        "fingerprints",
    )
    distinct = fingerprinted.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    distinct = materialize(distinct, "distinct")
    components = connected_components(
        find_near_duplicate_pairs(distinct.select("fingerprint"), max_distance)
    )

    linked = materialize(
        components.withColumnRenamed("node", "fingerprint").join(
            distinct, "fingerprint"
        ),
        "linked",
    )
    min_ids = materialize(
        linked.groupBy("component").agg(F.min("first_id").alias("first_id")), "firsts"
    )
    near_matches = salted_lookup(linked, col("component"), min_ids, "group").select(
        "fingerprint", "group.first_id"
    )
    exact_matches = (
        distinct.where("copies > 1")
        .join(linked, "fingerprint", "anti")
        .select("fingerprint", "first_id")
    )
    # Most documents have no duplicates and need no entry in the lookup table.
    groups = materialize(near_matches.union(exact_matches), "groups")
    counts = distinct.select("fingerprint", "copies")
    grouped = salted_lookup(
        fingerprinted, col("fingerprint"), groups, "group", counts=counts
    )
    return grouped.select(
        "doc_id",
        "fingerprint",
        coalesce("group.first_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows that share an id count as one document and are deduplicated to one row. Rows with a null id pass through.
    The join uses only the ids that have rows to drop, so documents are not shuffled if those ids fit in a broadcast.
    """
    docs_with_id = docs.where(col("doc_id").isNotNull())
    id_stats = find_near_duplicate_groups(
        docs_with_id, shingle_words, max_distance
    ).groupBy("doc_id")
    id_stats = id_stats.agg(
        expr("bool_or(doc_id = component_id) AS stays"), count("*").alias("n_rows")
    )
    duplicate_ids = materialize(
        id_stats.where("NOT stays OR n_rows > 1").drop("n_rows"), "duplicate-ids"
    )
    deduplicated = docs.where(col("doc_id").isNull()).unionByName(
        docs_with_id.join(duplicate_ids, "doc_id", "anti")
    )
    if (repeated_ids := duplicate_ids.where("stays")).isEmpty():
        return deduplicated
    return deduplicated.unionByName(
        docs_with_id.join(repeated_ids, "doc_id", "semi").dropDuplicates(["doc_id"])
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Return all pairs of distinct ``fingerprint`` values within ``max_distance`` bits, in one or both directions.

    Buckets with more than ``max_bucket_size`` fingerprints are treated as skewed. The default is the size above which
    scanning a bucket costs more than enumerating a full Hamming ball. It does not affect which pairs are found.
    """
    segments = max(2, max_distance // 2 + 1)
    max_bucket_size = max_bucket_size or sum(
        comb(FINGERPRINT_BITS, n_flips) for n_flips in range(max_distance + 1)
    )
    index = _build_segment_index(fingerprints, segments, max_distance)
    oversized_buckets = (
        index.groupBy("segment", "key").count().where(col("count") > max_bucket_size)
    )
    skewed = materialize(
        index.join(oversized_buckets, ["segment", "key"], "semi")
        .select("fingerprint")
        .distinct(),
        "crowded",
    )
    if skewed.isEmpty():
        return _search_segment_index(fingerprints, fingerprints, segments, max_distance)
    non_skewed = fingerprints.join(skewed, "fingerprint", "anti")
    return _search_segment_index(non_skewed, non_skewed, segments, max_distance).union(
        _search_segment_index(skewed, fingerprints, 1, max_distance)
    )


def _build_segment_index(
    fingerprints: DataFrame, segments: int, max_distance: int
) -> DataFrame:
    """Return one row per fingerprint and segment, with the segment's bits as ``key`` and its search ``radius``.

    Fingerprints that lie outside every segment's radius differ in at least ``max_distance + 1`` bits.
    """
    segment_structs = []
    for segment in range(min(segments, max_distance + 1)):
        low = FINGERPRINT_BITS * segment // segments
        high = FINGERPRINT_BITS * (segment + 1) // segments
        key = shiftrightunsigned(
            shiftleft("fingerprint", FINGERPRINT_BITS - high),
            FINGERPRINT_BITS - high + low,
        )
        fields = {
            "segment": segment,
            "key": key,
            "width": high - low,
            "radius": (max_distance - segment) // segments,
        }
        segment_structs.append(
            struct(*(lit(value).alias(name) for name, value in fields.items()))
        )
    return fingerprints.select("fingerprint", inline(array(*segment_structs)))


def _search_segment_index(
    queries: DataFrame, indexed: DataFrame, segments: int, max_distance: int
) -> DataFrame:
    probes = _build_segment_index(queries, segments, max_distance).withColumn(
        "own_key", col("key")
    )
    # Each step flips a lower bit than the previous step, or none (-1), so every key in the Hamming ball appears once.
    for n_flips in range(max_distance // segments):
        bit_positions = sequence(
            lit(-1), when(col("radius") > n_flips, col("width") - 1).otherwise(-1)
        )
        probes = probes.withColumn("bit", explode(bit_positions)).withColumns(
            {
                "key": expr("if(bit < 0, key, key ^ shiftleft(1L, bit))"),
                "width": greatest("bit", lit(0)),
            }
        )
    probes = probes.withColumnRenamed("fingerprint", "query")
    pair_filter = col("query") != col("fingerprint")
    if queries is indexed:
        # A self-join would find each pair in both directions, so probe only from the greater side.
        probes = probes.where("key <= own_key")
        pair_filter = expr("key < own_key OR fingerprint < query")
    index = _build_segment_index(indexed, segments, max_distance).select(
        "segment", "key", "fingerprint"
    )
    within_distance = (
        bit_count(col("query").bitwiseXOR(col("fingerprint"))) <= max_distance
    )
    # Force a sort-merge join: Spark's size estimates ignore the rows that generators add, so broadcasting is unsafe.
    return (
        probes.join(index.hint("merge"), ["segment", "key"])
        .where(pair_filter & within_distance)
        .select("query", "fingerprint")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict:
    majority_bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row, text in enumerate(to_utf8_bytes(texts)):
        if words := text.lower().split():
            shingles = map(
                b" ".join,
                zip(
                    *(words[start:] for start in range(min(shingle_words, len(words))))
                ),
            )
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
            )
            # Each 64-bit addition updates eight one-byte counters. Sum at most 255 shingles at once to avoid overflow.
            lanes = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
            bit_counts = (
                np.add.reduceat(lanes, np.arange(0, len(hashes), 255))
                .view(np.uint8)
                .sum(axis=0)
            )
            majority_bits[row] = 2 * bit_counts > len(hashes)
    return {"fingerprint": np.packbits(majority_bits).view(np.int64)}
