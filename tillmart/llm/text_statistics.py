"""Text statistics used as features by both quality models. Words are delimited by ASCII whitespace."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from tillmart.llm.arrays import (
    dense_ranks,
    encode_pair_keys,
    to_utf8_bytes,
    dictionary_encode_words,
)
from tillmart.llm.columns import apply_text_udf, with_struct_fields

# The UTF-8 bytes included in each count. A non-ASCII character is counted by its lead byte and treated as a letter.
UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
COUNTED_BYTES = {
    "word_chars": bytes(range(0x80)).translate(None, string.whitespace.encode())
    + UTF8_LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + UTF8_LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
}
BYTE_CLASSES = np.array(
    [
        [byte in byte_class for byte_class in COUNTED_BYTES.values()]
        for byte in range(256)
    ],
    np.int64,
)
COUNT_COLUMNS = (
    "n_words",
    *COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_top_word",
)

# Model features, defined as SQL expressions over the count columns.
SIGNALS = {
    "log_words": "ln(1 + n_words)",
    "log_word_length": "ln(1 + word_chars / greatest(n_words, 1))",
    "log_words_per_line": "ln(1 + n_words / greatest(n_lines, 1))",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "letter_share": "n_letters / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "stop_share": "n_stops / greatest(word_chars, 1)",
    "exclamation_share": "n_exclamations / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(n_letters, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_phrase_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "top_word_repeat_share": "greatest(n_top_word - 1, 0) / greatest(n_words, 1)",
}


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add or replace the ``COUNT_COLUMNS``, computed over each row's full ``text``. All counts are 0 for null text.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any trigram that occurs more than once in the text.
    ``n_top_word`` is the number of occurrences of the most frequent word.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(_count, ", ".join(f"{name} long" for name in COUNT_COLUMNS)),
    )


def signal(name: str) -> Column:
    return expr(SIGNALS[name])


def collect_labelled_signals(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ``SIGNALS`` and labels (True if good) of up to ``max_examples`` documents in pseudo-random order.

    ``labels`` has ``doc_id`` and ``quality``, where 0 is bad. Null labels and texts with no words are excluded, and
    a document with several labels gets the lowest. Sampling is done on the ids to avoid shuffling text.
    """
    sample_order = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.where(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    text_counts = with_text_counts(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    ).drop("text")
    examples = (
        text_counts.where("n_words > 0")
        .distinct()
        .orderBy(*sample_order, *COUNT_COLUMNS)
        .limit(max_examples)
    )
    rows = examples.select(col("good").cast("double"), *map(signal, SIGNALS)).collect()
    matrix = np.array(rows, float).reshape(len(rows), len(SIGNALS) + 1)
    return matrix[:, 1:], matrix[:, 0] > 0


def _count(texts: pa.Array) -> dict:
    histograms, n_lines, n_dup_lines = [], [], []
    for text in to_utf8_bytes(texts):
        histograms.append(np.bincount(np.frombuffer(text, np.uint8), minlength=256))
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_lines.append(len(lines))
        n_dup_lines.append(len(lines) - len(set(lines)))
    char_counts = dict(zip(COUNTED_BYTES, (np.array(histograms) @ BYTE_CLASSES).T))
    return {
        **char_counts,
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        **_count_words(texts),
    }


def _count_words(texts: pa.Array) -> dict:
    vocabulary, word_ids, n_words = dictionary_encode_words(texts)
    vocab_size = max(len(vocabulary), 1)
    text_indices = np.repeat(np.arange(len(texts)), n_words)

    distinct_keys, ngram_ids = dense_ranks(
        encode_pair_keys(text_indices, word_ids, vocab_size)
    )
    n_top_word = np.zeros(len(texts), np.int64)
    np.maximum.at(n_top_word, distinct_keys // vocab_size, np.bincount(ngram_ids))

    # An n-gram can only repeat if its prefix does, so extend only the repeated ones.
    starts = np.arange(len(word_ids))
    text_ends = np.cumsum(n_words)
    for length in (1, 2):
        can_extend = (np.bincount(ngram_ids)[ngram_ids] > 1) & (
            starts + length < text_ends[text_indices[starts]]
        )
        starts = starts[can_extend]
        _, ngram_ids = dense_ranks(
            encode_pair_keys(
                ngram_ids[can_extend], word_ids[starts + length], vocab_size
            )
        )
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    in_repeated_trigram[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(3)
    ] = True

    return {
        "n_words": n_words,
        "n_repeat_words": np.bincount(
            text_indices[in_repeated_trigram], minlength=len(texts)
        ),
        "n_distinct_words": np.bincount(
            distinct_keys // vocab_size, minlength=len(texts)
        ),
        "n_top_word": n_top_word,
    }
