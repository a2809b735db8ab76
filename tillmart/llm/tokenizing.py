"""Tokenize documents and split them into pieces that fit in a training sequence."""

import os
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillmart.llm.arrays import (
    from_binary,
    sizes_to_offsets,
    iter_text_slices,
    to_binary,
)
from tillmart.llm.memory import with_memory_release

SEQUENCE_TOKENS = 2048
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
TOKEN_ID_DTYPE = np.dtype("<u4")
SLICE_BYTES = 2**20
WORDS_PER_CALL = 128


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each row's full ``text``, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (packed little-endian uint32). Only a document's first piece can be shorter than ``capacity``. Null or empty text
    yields just ``end_id``, and duplicate rows yield duplicate pieces. The tokenizer file is read only on the driver.
    """
    tokenize = partial(
        _tokenize_and_split,
        Path(tokenizer_file).read_text(encoding="utf-8"),
        capacity,
        end_id,
    )
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        with_memory_release(tokenize), PIECES_SCHEMA
    )


def _tokenize_and_split(
    definition: str, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = None
    for batch in batches:
        encode = encode or _make_encoder(Tokenizer.from_str(definition))
        row_ranges, slices = zip(*iter_text_slices(batch["text"], SLICE_BYTES))
        for row_range, (token_ids, offsets) in zip(row_ranges, encode(slices)):
            doc_lengths = np.diff(offsets).astype(np.int64) + 1
            n_pieces = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            piece_indices = (
                np.arange(len(doc_indices)) - sizes_to_offsets(n_pieces)[doc_indices]
            )
            stop = (
                doc_lengths[doc_indices]
                - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
            )
            start = np.maximum(stop - capacity, 0)
            packed_ids = to_binary(
                np.insert(token_ids, offsets[1:], end_id),
                sizes_to_offsets(stop - start),
            )
            columns = [
                batch["doc_id"][row_range].take(doc_indices),
                piece_indices.astype(np.int32),
                start,
                stop - start,
                packed_ids,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "piece", "start", "length", "ids"]
            )


def _make_encoder(tokenizer: Tokenizer):
    """Return a function that encodes slices of texts, yielding each slice's token ids and per-text offsets."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    added_tokens_are_plain = all(
        re.fullmatch(r"[\w<|>/]+", t.content, re.ASCII) and not (t.lstrip or t.rstrip)
        for t in added_tokens
    )
    if tokenizer.normalizer or not is_plain_byte_level or not added_tokens_are_plain:
        return partial(_encode_texts, tokenizer)
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    return partial(_encode_distinct_words, tokenizer, token_bytes)


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        TOKEN_ID_DTYPE,
    )


def _encode_texts(
    tokenizer: Tokenizer, slices: list[pa.Array]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for texts in slices:
        ids_per_text = [_encode_text(tokenizer, text) for text in texts.to_pylist()]
        yield np.concatenate(
            [np.empty(0, TOKEN_ID_DTYPE), *ids_per_text]
        ), sizes_to_offsets([len(ids) for ids in ids_per_text])


def _encode_distinct_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, slices: list[pa.Array]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the same ids as ``_encode_texts`` for byte-level BPE, encoding each distinct word once across slices."""
    words, text_offsets_per_slice = zip(*map(_split_words, slices))
    encoded_chunks = pa.chunked_array(words).dictionary_encode().chunks
    ids_per_word = _encode_words(
        tokenizer, token_bytes, encoded_chunks[-1].dictionary.view(pa.string())
    )
    for chunk, text_offsets in zip(encoded_chunks, text_offsets_per_slice, strict=True):
        token_ids, word_offsets = from_binary(
            ids_per_word.take(chunk.indices), TOKEN_ID_DTYPE
        )
        yield token_ids, word_offsets[text_offsets]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries. Returns the words (the last is empty) and per-text word offsets."""
    data, offsets = from_binary(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == ord(" ")
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[1:-1] = is_visible[:-1] & (is_space | (data == ord("\n")))[1:]
    boundaries[1:-1] |= ((data >= ord("a")) & (data <= ord("z")))[:-1] & (
        (data == ord(",")) | (data == ord("."))
    )[1:]
    boundaries[:-2] |= is_space[:-1] & is_visible[1:]
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    return to_binary(data, np.append(boundaries, len(data))), np.searchsorted(
        boundaries, offsets
    )


def _encode_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: pa.Array
) -> pa.Array:
    """Return the packed token ids of each word.

    Tokenizer calls are expensive, so words whose only whitespace is one leading space or newline are concatenated and
    encoded in batches. Such words tokenize independently, and their boundaries are recovered from token byte lengths.
    """
    is_batchable = pc.match_substring_regex(
        words, r"^[ \n][^\s\p{Z}\p{Cc}]+$"
    ).to_numpy(zero_copy_only=False)
    data, offsets = from_binary(words.filter(is_batchable))
    word_batches = to_binary(
        data, np.append(offsets[::WORDS_PER_CALL], offsets[-1])
    ).view(pa.string())
    (batched_ids, _), unbatched = _encode_texts(
        tokenizer, [word_batches, words.filter(~is_batchable)]
    )
    batched = to_binary(
        batched_ids,
        np.searchsorted(sizes_to_offsets(token_bytes[batched_ids]), offsets),
    )
    reorder_indices = (
        np.where(
            is_batchable,
            np.cumsum(is_batchable),
            len(batched) + np.cumsum(~is_batchable),
        )
        - 1
    )
    return pa.concat_arrays([batched, to_binary(*unbatched)]).take(reorder_indices)
