import zlib
from collections import Counter
from math import log10

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    split_words,
    generate_random_texts,
    read_table_rows,
)
from tillmart.llm.lm_scoring import score_documents
from tillmart.llm.queries import document_likelihoods

START, END = 0, 1


class KneserNey:
    """Recursive, dictionary-based reference implementation of interpolated Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        self.words = Counter(ngram[-1] for ngram in self.counts[order].elements())
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.mass = Counter()
        self.followers = Counter()
        self.discounts = {}
        for length, counts in self.counts.items():
            count_of_counts = Counter(counts.values())
            self.discounts[length] = (count_of_counts[1] + 1) / (
                count_of_counts[1] + 1 + 2 * (count_of_counts[2] + 1)
            )
            for ngram, count in counts.items():
                self.mass[ngram[:-1]] += count
                self.followers[ngram[:-1]] += 1

    def grams(self, text):
        tokens = [START] * (self.order - 1) + split_words(ascii_lower(text)) + [END]
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.chance(ngram[1:])
        context = ngram[:-1]
        discount = self.discounts[len(ngram)]
        if not self.mass[context]:
            return backoff_prob
        discounted_count = max(self.counts[len(ngram)][ngram] - discount, 0)
        return (
            discounted_count + discount * self.followers[context] * backoff_prob
        ) / self.mass[context]

    def rows(self, texts):
        total = self.words.total()
        for ngrams in map(self.grams, texts):
            counts = [self.words[ngram[-1]] for ngram in ngrams]
            unigram_score = sum(
                log10((count + 0.5) / (total + 0.5 * (len(self.words) + 1)))
                for count in counts
            )
            score = sum(log10(self.chance(ngram)) for ngram in ngrams)
            yield pytest.approx(
                (len(ngrams), sum(map(bool, counts)), total, unigram_score, score),
                rel=1e-9,
            )


def test_reference_model_probabilities_sum_to_one():
    model = KneserNey(generate_random_texts(30, "abcdef", 12), 3)
    for context in [(START, START), ("a", "b"), ("new", "a"), ("new", "new")]:
        assert sum(
            model.chance((*context, word)) for word in [*model.words, "new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 4])
def test_edge_cases_across_blocks_match_reference(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *generate_random_texts(60, "aabcdefGg", 80),
        "so long " * 3000,
        "never seen before",
    ]
    is_train = when(col("doc_id") % 3 != 0, True)
    rows = sorted(
        score_documents(
            documents(spark, texts), is_train, order, block_bytes=300
        ).collect()
    )
    model = KneserNey([text for doc_id, text in enumerate(texts) if doc_id % 3], order)
    assert [row[2:] for row in rows] == list(model.rows(texts))


@pytest.mark.parametrize(
    "texts, expected", [([], []), (["a b"], [(0, False, 3, 0, 0, 0.0, 0.0)])]
)
def test_handles_empty_training_set(spark, texts, expected):
    assert (
        score_documents(documents(spark, texts), lit(False), order=2).collect()
        == expected
    )


def test_held_out_scores_match_reference_and_beat_unigram_baseline(spark, data_root):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_table_rows(f"{data_root}/sf0.001", "documents")
    }
    model = KneserNey(
        [text for doc_id, text in texts.items() if zlib.crc32(b"%d" % doc_id) % 5 != 1],
        3,
    )
    rows = document_likelihoods(spark, f"{data_root}/sf0.001").collect()
    assert [row[2:7] for row in rows] == list(
        model.rows(texts[row.doc_id] for row in rows)
    )
    assert (
        len(rows) == len(texts)
        and sum(row.score - row.base_score for row in rows if row.held_out) > 0
    )
