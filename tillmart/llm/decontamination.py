"""Benchmark decontamination with suffix arrays over the training texts.

Each input partition is split into shards of whole documents. A suffix array is built per shard and binary-searched for
every suffix of every benchmark item. The corpus is never shuffled, and repeated passages add no extra cost. The
benchmark is sent to the executors in size-bounded blocks, with one pass over the corpus per block.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. A null text has no words.
Positions are zero-based word offsets. Item ids are returned as strings.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from tillmart.llm.arrays import encode_pair_keys, concat_ranges, iter_text_slices
from tillmart.llm.columns import ddl_to_arrow_schema, apply_text_udf, with_struct_fields
from tillmart.llm.suffix_array import Probes, SuffixArray
from tillmart.operators.frames import union_all
from tillmart.sources.workspace import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
SHARD_BYTES = 2 * 2**20
BLOCK_BYTES = 8 * 2**20

FINDINGS_SCHEMA = "n_words long, longest_match long, spans array<struct<start: long, stop: long, item_id: string>>"
MATCHES_SCHEMA = (
    "item_id string, item_start long, length long, doc_id long, doc_start long"
)

BenchmarkBlock = tuple[list[str], Probes]


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each row with the overlap between its ``text`` and the benchmark items (``item_id``, ``text``).

    A match is a verbatim run of at least ``window`` words of an item, or the whole of a shorter item. Adds or
    replaces ``n_words``; ``spans``, the word ranges covered by each item's matches; ``item_ids``; ``longest_match``;
    ``n_hit``, the number of words in any span; and ``contaminated``, true if ``n_hit`` is nonzero and at least
    ``min_hit_percent`` percent of ``n_words``. Duplicate rows are preserved. Items that share an id, including null,
    count as one item. Items without words match nothing.
    """

    def search_block(load_block: Callable[[], BenchmarkBlock]) -> Column:
        return apply_text_udf(
            partial(_find_spans, block=load_block(), window=window),
            FINDINGS_SCHEMA,
            SHARD_BYTES,
        )

    first_loader, *other_loaders = _make_block_loaders(benchmark, block_bytes)
    findings = with_struct_fields(docs, search_block(first_loader))
    if other_loaders:
        block_findings = (
            with_struct_fields(docs.select("text"), search_block(loader)).where(
                "longest_match > 0"
            )
            for loader in other_loaders
        )
        findings = _merge_block_findings(findings, block_findings)

    findings = findings.withColumn("spans", sort_array(array_distinct("spans")))
    findings = findings.withColumns(
        {
            "item_ids": sort_array(array_distinct("spans.item_id")),
            "n_hit": _count_covered_words(),
        }
    )
    n_hit = col("n_hit")
    return findings.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the ``length`` and one location of the longest verbatim corpus match for each suffix of each item.

    Suffixes whose first word does not occur in the corpus are omitted.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    schema = ddl_to_arrow_schema(MATCHES_SCHEMA)

    def select_longest(matches: DataFrame) -> DataFrame:
        best = F.max(struct("length", "doc_id", "doc_start")).alias("best")
        return (
            matches.groupBy("item_id", "item_start")
            .agg(best)
            .select("item_id", "item_start", "best.*")
        )

    search_fns = (
        partial(_find_longest_in_partition, load_block(), schema)
        for load_block in _make_block_loaders(benchmark, block_bytes)
    )
    return select_longest(
        union_all(
            materialize(
                select_longest(texts.mapInArrow(search_fn, MATCHES_SCHEMA)), "matches"
            )
            for search_fn in search_fns
        )
    )


def _make_block_loaders(
    benchmark: DataFrame, block_bytes: int
) -> list[Callable[[], BenchmarkBlock]]:
    """Hash-partition the benchmark into blocks of up to roughly ``block_bytes`` and return a loader for each."""
    items = benchmark.select(col("item_id").cast("string"), "text").where(
        col("text").isNotNull()
    )
    n_blocks = (
        items.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    ) // block_bytes + 1

    def load_block(block: int) -> BenchmarkBlock:
        rows = (
            items.where(pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block)
            .distinct()
            .collect()
        )
        return [row.item_id for row in rows], Probes(
            pa.array([row.text for row in rows], pa.string())
        )

    return [partial(load_block, block) for block in range(n_blocks)]


def _merge_block_findings(
    findings: DataFrame, block_findings: Iterator[DataFrame]
) -> DataFrame:
    """Merge the other blocks' results into ``findings``, materializing each before the next block is loaded."""
    digest = sha2("text", 256).alias("_digest")
    hits = union_all(
        materialize(df.select(digest, "spans", "longest_match"), "spans")
        for df in block_findings
    )
    spans = flatten(collect_set("spans")).alias("_spans")
    longest = F.max("longest_match").alias("_longest")
    hits = materialize(hits.groupBy("_digest").agg(spans, longest), "spans")
    merged_columns = {
        "spans": concat("spans", coalesce(hits["_spans"], array())),
        "longest_match": greatest("longest_match", hits["_longest"]),
    }
    joined = findings.join(hits, digest == hits["_digest"], "left")
    return joined.withColumns(merged_columns).drop(
        *(hits[name] for name in hits.columns)
    )


def _count_covered_words() -> Column:
    """Count the words in the union of ``spans``, which must be sorted."""

    def add_span(acc: Column, span: Column) -> Column:
        stop = greatest(acc["stop"], span["stop"])
        n_covered = acc["words"] + stop - greatest(acc["stop"], span["start"])
        return struct(n_covered.alias("words"), stop.alias("stop"))

    return aggregate("spans", expr("named_struct('words', 0L, 'stop', 0L)"), add_span)[
        "words"
    ]


def _find_spans(texts: pa.Array, block: BenchmarkBlock, window: int) -> dict:
    item_ids, probes = block
    shard = SuffixArray(texts)
    min_match_lengths = np.minimum(probes.n_words, window)
    longest_match = np.zeros(len(texts), np.int64)
    spans = [[] for _ in range(len(texts))]
    for length, suffixes, low, high in shard.search(probes):
        items = probes.text_of[suffixes]
        meets_min_length = min_match_lengths[items] <= length
        # For a given match length, any two suffix array ranges are either identical or disjoint.
        ranks = concat_ranges(
            np.unique(low[meets_min_length]), np.unique(high[meets_min_length])
        )
        longest_match[shard.locate(shard.order[ranks])[0]] = length

        is_window = min_match_lengths[items] == length
        if is_window.any():
            for text_index, start, stop, item in _merge_match_spans(
                shard, items[is_window], low[is_window], high[is_window], length
            ):
                spans[text_index].append((start, stop, item_ids[item]))
    return {"n_words": shard.n_words, "longest_match": longest_match, "spans": spans}


def _merge_match_spans(
    shard: SuffixArray,
    items: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    length: int,
) -> Iterator:
    """Merge each item's overlapping or adjacent window matches into (text index, start, stop, item index) spans."""
    items, low, high = np.unique([items, low, high], axis=1)
    stride = len(shard.order) + length
    keys = np.sort(
        encode_pair_keys(
            np.repeat(items, high - low), shard.order[concat_ranges(low, high)], stride
        )
    )
    has_gap = np.diff(keys) > length
    first_keys = keys[np.append(True, has_gap)]
    last_keys = keys[np.append(has_gap, True)]
    text_indices, starts = shard.locate(first_keys % stride)
    return zip(
        text_indices,
        starts,
        starts + last_keys - first_keys + length,
        first_keys // stride,
    )


def _find_longest_in_partition(
    block: BenchmarkBlock, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids, probes = block
    lengths, doc_starts = np.zeros((2, len(probes.symbols)), np.int64)
    doc_ids = np.full(len(lengths), None)
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"], SHARD_BYTES):
            shard = SuffixArray(texts)
            shard_doc_ids = np.array(batch["doc_id"][row_slice].to_pylist(), object)
            for length, suffixes, low, _ in shard.search(probes):
                is_longer = lengths[suffixes] < length
                improved = suffixes[is_longer]
                text_indices, doc_starts[improved] = shard.locate(
                    shard.order[low[is_longer]]
                )
                lengths[improved], doc_ids[improved] = (
                    length,
                    shard_doc_ids[text_indices],
                )
    matched = np.flatnonzero(lengths)
    items = probes.text_of[matched]
    key_columns = [np.array(item_ids, object)[items], matched - probes.starts[items]]
    yield pa.record_batch(
        [*key_columns, lengths[matched], doc_ids[matched], doc_starts[matched]],
        schema=schema,
    )
