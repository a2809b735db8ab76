"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1 and -1 (Dietterich and Bakiri, JAIR 1995), and one binary logistic
classifier is trained per bit on hashed byte n-grams. Loss-weighted decoding (Escalera, Pujol and Radeva,
TPAMI 2010) then selects the nearest codeword, weighting each bit by its accuracy for that language.

Classifiers are trained in parallel on shards of a bounded sample, then averaged. Prediction requires no shuffle.
"""

import random
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tillmart.llm.arrays import to_utf8_bytes
from tillmart.llm.columns import apply_text_udf, with_struct_fields

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"
LETTER_PATTERN = r"\p{L}"

# The model holds 2 ** BUCKET_BITS weights for each of fewer than MAX_LANGUAGES bits, which is 16 MB at most.
BUCKET_BITS = 14
MAX_LANGUAGES = 256
TRAINING_SHARDS = 4

STEPS_PER_LANGUAGE = 2500
LEARNING_RATE = 0.5
# Most steps train on short excerpts, because long texts are too easy to classify and generalize poorly to short ones.
EXCERPT_WORDS = (1, 2, 2, 3, 4, 6, 10, 20, 50, None)

NON_LETTERS = (string.digits + string.punctuation + string.whitespace).encode()
NON_LETTERS_TO_SPACES = bytes.maketrans(NON_LETTERS, b" " * len(NON_LETTERS))
# Multiplying a 4-byte window by these left-shifted odd constants hashes its first 1, 2, 3 and 4 bytes.
NGRAM_HASH_MULTIPLIERS = np.array(
    [[0xB1 << 24], [0x9E37 << 16], [0x85EBCB << 8], [0xC2B2AE35]], np.uint32
)
NGRAM_HASH_SALTS = np.array(
    [[0x0124_0000], [0x3C6E_F372], [0xA54F_F53A], [0x510E_527F]], np.uint32
)


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained ECOC model. ``codewords`` and ``trust`` have shape (languages, bits); ``weights`` is (buckets, bits)."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of classifier margins to per-language probabilities using loss-weighted decoding."""
        loss = np.logaddexp(0, -margins) @ (self.trust * (self.codewords > 0)).T
        loss += np.logaddexp(0, margins) @ (self.trust * (self.codewords < 0)).T
        # Two codewords differ in about half their bits, so twice the gap in mean loss is one classifier's log-odds.
        odds = np.exp(2 * (loss.min(axis=1, keepdims=True) - loss))
        return odds / odds.sum(axis=1, keepdims=True)


def make_codewords(num_languages: int) -> np.ndarray:
    """Build codewords that differ in at least half their bits: exhaustive up to six languages, else Hadamard rows."""
    rows = (
        2 ** np.arange(num_languages) // 2
        if num_languages <= 6
        else np.arange(num_languages)
    )
    num_bits = 2 ** int(rows.max(initial=0)).bit_length() - 1
    return np.where(
        np.bitwise_count(rows[:, None] & np.arange(1, num_bits + 1)) % 2, -1, 1
    ).astype(np.float32)


def fit_language_id_model(
    docs: DataFrame, texts_per_language: int = 2000
) -> LanguageIdModel:
    """Fit a model on ``text`` and ``lang``, using at most ``texts_per_language`` distinct texts per language.

    Rows with a null language or no letters are excluded from the sample. Sampling is by text hash, so the model
    does not depend on row order or partitioning.
    """
    labelled_df = docs.select("lang", "text").where(col("lang").isNotNull())
    num_texts = count_distinct(
        when(col("text").rlike(LETTER_PATTERN), xxhash64("text"))
    )
    text_counts = dict(
        labelled_df.groupBy("lang").agg(num_texts).limit(MAX_LANGUAGES + 1).collect()
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang holds more than {MAX_LANGUAGES} different values."
        )
    languages = tuple(sorted(text_counts))
    codewords = make_codewords(len(languages))

    weights = np.zeros((2**BUCKET_BITS, codewords.shape[1]), np.float32)
    correct_counts = np.ones(codewords.shape)
    if len(languages) > 1:
        sharded_sample = _sample_per_language(
            labelled_df, text_counts, texts_per_language
        ).groupBy("shard")
        shard_models = sharded_sample.applyInArrow(
            lambda rows: _fit_shard(rows, languages), "weights binary, right binary"
        ).collect()
        for shard_model in sorted(shard_models):
            weights += np.frombuffer(shard_model.weights, np.float32).reshape(
                weights.shape
            ) / len(shard_models)
            correct_counts += np.frombuffer(shard_model.right).reshape(
                correct_counts.shape
            )
    return LanguageIdModel(
        languages,
        codewords,
        weights,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
    )


def with_language(
    docs: DataFrame, model: LanguageIdModel, min_lead: float = 0.1
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous``, based only on each row's full ``text``.

    A prediction is ambiguous if its score exceeds the runner-up's by less than ``min_lead``; ties are broken by
    language name. Null texts and texts without letters are ``und``, score 0 and are ambiguous, as are all texts
    if the model has no languages. Duplicate rows are preserved and existing output columns are overwritten.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            partial(_predict, model=model, min_lead=min_lead), PREDICTION_SCHEMA
        ),
    )


def _sample_per_language(
    labelled_df: DataFrame, text_counts: dict[str, int], texts_per_language: int
) -> DataFrame:
    """Draw a sample stratified by language and assign it to training shards.

    Each language is downsampled to about twice the sample size before the shuffle. ``text_counts`` holds the number
    of distinct texts per language.
    """
    fractions = {
        lang: 2 * texts_per_language / max(n, 1) for lang, n in text_counts.items()
    }
    fraction_map = create_map(*(lit(x) for entry in fractions.items() for x in entry))
    text_hash = xxhash64("text")
    downsampled_df = labelled_df.where(
        pmod(text_hash, lit(2**48)) / 2**48 < fraction_map[col("lang")]
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(text_hash, "text"))
    return (
        downsampled_df.where(col("text").rlike(LETTER_PATTERN))
        .distinct()
        .withColumn("rank", rank)
        .where(col("rank") <= texts_per_language)
        .withColumn("size", count("*").over(Window.partitionBy("lang")))
        # Replicate the texts of languages with fewer texts than shards, so that every shard sees every language.
        .withColumn("shard", explode(sequence(lit(0), lit(TRAINING_SHARDS - 1))))
        .where(
            pmod(col("rank") - col("shard"), least("size", lit(TRAINING_SHARDS))) == 0
        )
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    return [
        text.translate(NON_LETTERS_TO_SPACES)
        for text in to_utf8_bytes(pc.utf8_lower(texts))
    ]


def _extract_ngram_features(letters: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of a text's n-grams and the square roots of their relative frequencies."""
    padded = b" " + letters + b"   "
    windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=1).copy()
    hashes = windows * NGRAM_HASH_MULTIPLIERS
    hashes += NGRAM_HASH_SALTS
    hashes >>= 32 - BUCKET_BITS
    counts = np.bincount(hashes.ravel())
    buckets = np.flatnonzero(counts > 0)
    return buckets, np.sqrt(counts[buckets].astype(np.float32) / hashes.size)


def _fit_shard(rows: pa.Table, languages: tuple[str, ...]) -> pa.Table:
    """Train all bit classifiers with AdaGrad, counting correct predictions before each update (progressive validation)."""
    rows = rows.sort_by([("lang", "ascending"), ("rank", "ascending")])
    texts_by_language = {}
    for lang, letters in zip(
        rows["lang"].to_pylist(), _normalize_texts(rows["text"].combine_chunks())
    ):
        texts_by_language.setdefault(languages.index(lang), []).append(letters.split())

    codewords = make_codewords(len(languages))
    rng = random.Random(0)
    weights = np.zeros((2**BUCKET_BITS, codewords.shape[1]), np.float32)
    squared_grad_sums = np.full_like(weights, 1e-3)
    correct_counts = np.zeros(codewords.shape)
    for step in range(STEPS_PER_LANGUAGE):
        for lang_index, texts in texts_by_language.items():
            words = rng.choice(texts)
            length = min(
                EXCERPT_WORDS[step % len(EXCERPT_WORDS)] or len(words), len(words)
            )
            start = rng.randint(0, len(words) - length)
            buckets, values = _extract_ngram_features(
                b" ".join(words[start : start + length])
            )
            active_weights = weights.take(buckets, axis=0)
            signed_margins = codewords[lang_index] * (values @ active_weights)
            correct_counts[lang_index] += signed_margins > 0
            gradient = values[:, None] * (
                codewords[lang_index] * np.exp(-np.logaddexp(0, signed_margins))
            )
            squared_grad_sums[buckets] = updated_sums = (
                squared_grad_sums.take(buckets, axis=0) + gradient**2
            )
            weights[buckets] = active_weights + LEARNING_RATE * gradient / np.sqrt(
                updated_sums
            )
    return pa.table(
        {"weights": [weights.tobytes()], "right": [correct_counts.tobytes()]}
    )


def _predict(texts: pa.Array, model: LanguageIdModel, min_lead: float) -> dict:
    predictions = np.full(len(texts), UNDETERMINED, object)
    score = np.zeros(len(texts))
    lead = np.full(len(texts), -1.0)
    valid_indices = np.flatnonzero(
        pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(zero_copy_only=False)
    )
    if model.languages and len(valid_indices):
        features = map(
            _extract_ngram_features, _normalize_texts(texts.take(valid_indices))
        )
        probs = model.decode(
            np.array(
                [
                    values @ model.weights.take(buckets, axis=0)
                    for buckets, values in features
                ]
            )
        )
        sorted_probs = np.sort(np.pad(probs, [(0, 0), (1, 0)]), axis=1)
        predictions[valid_indices] = np.array(model.languages, object)[
            probs.argmax(axis=1)
        ]
        score[valid_indices], lead[valid_indices] = (
            sorted_probs[:, -1],
            sorted_probs[:, -1] - sorted_probs[:, -2],
        )
    return {"lang_pred": predictions, "score": score, "ambiguous": lead < min_lead}
