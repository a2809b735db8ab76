"""Document scoring with an n-gram language model trained on the corpus.

Documents are materialized once as blocks of token IDs. Each block receives the global counts of its own n-grams,
builds that part of the backoff automaton, and uses it to score its documents. The model can therefore grow with the
corpus, while each task holds only one block's data and the driver collects only a few totals.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.llm.backoff_automaton import SmoothingParams, build_automaton
from tillmart.llm.ngram_counts import (
    OCCURRENCES,
    count_ngrams,
    map_blocks,
    read_global_counts,
)
from tillmart.llm.scratch import materialize_bucketed
from tillmart.llm.token_blocks import TokenBlock, token_blocks

SCORES_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
BLOCK_BYTES = 6 * 2**20
SHARD_TOKENS = 500_000


def score_documents(
    docs: DataFrame, train: Column, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score the full ``text`` of every row with a model trained on the rows where ``train`` is true.

    Text is split on ASCII whitespace, A-Z is lowercased and an end token is appended; null text is treated as empty.
    Returns ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens``, and two log10
    probabilities: ``score`` from a Kneser-Ney model of the given ``order``, and ``base_score`` from a unigram model
    with add-0.5 smoothing. Both are 0 if there are no training rows. Duplicate rows are preserved in both training
    and output. To score one corpus with a model trained on another, pass their union.
    """
    if order < 2:
        raise ValueError("A backoff model needs an order of 2 or more.")
    blocks = materialize_bucketed(
        token_blocks(docs, train, block_bytes), "block", "token-blocks"
    )
    total_tokens, train_tokens = (
        total or 0 for total in blocks.agg(F.sum("size"), F.sum("train_size")).first()
    )
    shards = max(
        total_tokens // SHARD_TOKENS,
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    global_counts_df = count_ngrams(blocks, order, shards)
    score_func = partial(
        _score_block, _estimate_smoothing(global_counts_df, order), train_tokens, shards
    )
    return map_blocks(blocks, global_counts_df, score_func, SCORES_SCHEMA)


def _estimate_smoothing(answers: DataFrame, order: int) -> SmoothingParams:
    """Estimate the discount for each n-gram length from the global counts in ``answers``, using Ney's formula.

    One is added to the singleton and doubleton counts to keep each discount between 0 and 1.
    """
    sums = (F.sum(name).alias(name) for name in ("seen", "once", "twice", "mass"))
    stats_by_length = {
        row.length: row for row in answers.groupBy("length").agg(*sums).collect()
    }
    if not stats_by_length:
        return SmoothingParams(dict.fromkeys(range(1, order + 1), 0.0), 0, 0)
    discounts = {
        length: (row.once + 1) / (row.once + 2 * row.twice + 3)
        for length, row in stats_by_length.items()
    }
    return SmoothingParams(discounts, stats_by_length[1].seen, stats_by_length[1].mass)


def _score_block(
    smoothing: SmoothingParams,
    train_tokens: int,
    shards: int,
    row: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    block = TokenBlock(row, order=len(smoothing.discounts))

    def get_counts(length: int) -> np.ndarray:
        return read_global_counts(
            block, length, answers.filter(pc.equal(answers["length"], length)), shards
        )[0]

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, block.doc_offsets[:-1])

    scores = sum_by_document(
        build_automaton(block.grams, get_counts, smoothing).traverse(block.tokens)
    )
    unigram_counts = get_counts(1)[OCCURRENCES]
    unigram_log_probs = np.log10(
        (unigram_counts + 0.5) / (train_tokens + 0.5 * (smoothing.vocabulary + 1))
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "trained": block.trained,
            "n_tokens": np.diff(block.doc_offsets),
            "n_known": sum_by_document(np.sign(unigram_counts)[block.tokens]),
            "train_tokens": np.full(len(scores), train_tokens),
            "base_score": sum_by_document(unigram_log_probs[block.tokens]),
            "score": scores,
        }
    )
