"""Encode whole documents into blocks of word ids and index each block's distinct n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from tillmart.llm.arrays import (
    dense_ranks,
    encode_pair_keys,
    to_utf8_bytes,
    iter_text_slices,
    dictionary_encode_words,
)
from tillmart.llm.columns import ddl_to_arrow_schema

BLOCKS_SCHEMA = "doc_ids array<long>, trained array<boolean>, size long, train_size long, words binary, tokens binary"
LOWERCASE_TABLE = bytes(range(256)).lower()

# Ids of the two special tokens, also used as their hashes. START only appears as context.
START, END = 0, 1


def token_blocks(docs: DataFrame, is_train: Column, block_bytes: int) -> DataFrame:
    """Group consecutive documents into one row per block, each with at most roughly ``block_bytes`` of text.

    Materialize the result before using the nondeterministic ``block`` id.
    """
    input_df = docs.select(
        col("doc_id").cast("long"),
        "text",
        coalesce(is_train, lit(False)).alias("trained"),
    )
    blocks = input_df.mapInArrow(
        partial(_encode_blocks, ddl_to_arrow_schema(BLOCKS_SCHEMA), block_bytes),
        BLOCKS_SCHEMA,
    )
    return blocks.withColumn("block", monotonically_increasing_id())


@dataclass(frozen=True)
class NGrams:
    """The distinct n-grams of one length in a block, sorted by context and last word. Id 0 is the all-START n-gram.

    ``context`` and ``suffix`` hold the ids of the (n-1)-grams formed by dropping the last and first word respectively.
    """

    context: np.ndarray
    word: np.ndarray
    suffix: np.ndarray
    train_count: np.ndarray


class TokenBlock:
    """A decoded ``token_blocks`` row with its tokens. ``grams[n]`` holds its n-grams for each n up to ``order``."""

    def __init__(self, row: pa.RecordBatch | pa.Table, order: int):
        self.id = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.trained = row["trained"][0].values
        self.word_hashes = np.frombuffer(row["words"][0].as_buffer(), np.uint64)
        byte_planes = np.frombuffer(
            zstandard.decompress(row["tokens"][0].as_buffer()), np.uint8
        ).reshape(4, -1)
        self.tokens = np.stack(byte_planes, axis=1).view(np.int32).ravel()
        self.doc_offsets = np.append(0, np.flatnonzero(self.tokens == END) + 1)

        train_mask = np.repeat(
            self.trained.to_numpy(zero_copy_only=False), np.diff(self.doc_offsets)
        )
        vocab_size = len(self.word_hashes)
        ngram_ids = self.tokens
        zeros = np.zeros(vocab_size, np.int32)
        self.grams = {
            1: NGrams(
                zeros,
                np.arange(vocab_size),
                zeros,
                np.bincount(ngram_ids[train_mask], minlength=vocab_size),
            )
        }
        for length in range(2, order + 1):
            contexts = np.roll(ngram_ids, 1)
            contexts[self.doc_offsets[:-1]] = START
            keys, ranks = dense_ranks(
                np.append(START, encode_pair_keys(contexts, self.tokens, vocab_size))
            )
            suffix = np.zeros(len(keys), np.int32)
            suffix[ranks[1:]] = ngram_ids
            ngram_ids, context = ranks[1:], keys // vocab_size
            fields = (
                context,
                keys - context * vocab_size,
                suffix,
                np.bincount(ngram_ids[train_mask], minlength=len(keys)),
            )
            self.grams[length] = NGrams(*(field.astype(np.int32) for field in fields))

    def hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of each n-gram that is consistent across blocks."""
        if length == 1:
            return self.word_hashes
        context_hashes = self.hashes(length - 1) * np.uint64(
            0x9E3779B97F4A7C15
        ) + np.uint64(length << 40)
        context_hashes ^= context_hashes >> np.uint64(29)
        return (
            context_hashes[self.grams[length].context]
            + self.word_hashes[self.grams[length].word]
        )


def _encode_blocks(
    schema: pa.Schema, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_range, texts in iter_text_slices(batch["text"], block_bytes):
            vocabulary, word_ids, n_words = dictionary_encode_words(
                texts, LOWERCASE_TABLE
            )
            tokens = np.insert(word_ids + 2, np.cumsum(n_words), END)
            word_hashes = np.array(
                [START, END, *map(xxhash.xxh3_64_intdigest, to_utf8_bytes(vocabulary))],
                np.uint64,
            )
            train_mask = batch["trained"][row_range].to_numpy(zero_copy_only=False)
            block = {
                "doc_ids": batch["doc_id"][row_range].to_pylist(),
                "trained": train_mask,
                "size": len(tokens),
                "train_size": (n_words[train_mask] + 1).sum(),
                "words": word_hashes.tobytes(),
                # Grouping bytes by significance (byte shuffling) greatly improves compression.
                "tokens": zstandard.compress(
                    tokens.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
                ),
            }
            yield pa.RecordBatch.from_pylist([block], schema)
