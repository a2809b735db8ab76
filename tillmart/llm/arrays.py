"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OUTPUT_BATCH_BYTES = 4 * 2**20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    sizes = stops - starts
    return np.repeat(starts - sizes_to_offsets(sizes)[:-1], sizes) + np.arange(
        sizes.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative integers in ascending order and return them with their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    # Packing each index into its key's low bits and sorting directly is several times faster than argsort.
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the zero-based dense rank of each input key."""
    sorted_keys, order = sort_with_indices(keys)
    is_run_start = run_start_mask(sorted_keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return sorted_keys[is_run_start], ranks


def encode_pair_keys(
    major: np.ndarray, minor: np.ndarray, minor_bound: int
) -> np.ndarray:
    """Encode each pair as a single integer, preserving lexicographic order."""
    return major.astype(np.int64) * minor_bound + minor


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose i-th element holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a binary array. Inverse of ``to_binary``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.binary())
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int32)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def iter_text_slices(
    texts: pa.Array, slice_bytes: int
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row slice, texts)`` chunks of up to roughly ``slice_bytes``. Texts are never split; nulls become empty strings."""
    texts = texts.cast(pa.string())
    texts = texts.fill_null("") if texts.null_count else texts
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // slice_bytes) + 1)
    for start, stop in pairwise(
        np.unique(np.searchsorted(offsets, split_points)).tolist()
    ):
        yield slice(start, stop), texts[start:stop]


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to a UTF-8 ``bytes`` object."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def dictionary_encode_words(
    texts: pa.Array, translation: bytes | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Apply the optional byte ``translation`` table, split on ASCII whitespace and dictionary-encode the words.

    Return the vocabulary, the flattened vocabulary indices of all words, and the word count of each text.
    """
    if translation:
        data, offsets = from_binary(texts)
        texts = to_binary(
            np.frombuffer(data.tobytes().translate(translation), np.uint8), offsets
        ).view(pa.string())
    texts = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), None, texts))
    encoded = words.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(words.offsets.to_numpy()).astype(np.int64),
    )


def iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema, payload_field: str
) -> Iterator[pa.RecordBatch]:
    """Yield size-bounded record batches, estimating each row's size from the length of ``payload_field``."""
    buffered_rows, batch_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        batch_bytes += len(row.get(payload_field) or "") + 256
        if batch_bytes >= OUTPUT_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, batch_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)
