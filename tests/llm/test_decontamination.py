import hashlib
import re
from collections import defaultdict
from difflib import SequenceMatcher

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    create_df,
    generate_random_texts,
    read_table_rows,
)
from tillmart.llm.decontamination import find_longest_matches, with_contamination
from tillmart.llm.queries import document_contamination
from tillmart.llm.suffix_array import sort_suffixes

ITEMS_SCHEMA = "item_id long, text string"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(texts, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, item in items:
        words = words_of(item)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(str(item_id))
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    assert sort_suffixes(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("block_bytes", [10**6, 200])
def test_edge_cases_match_brute_force(spark, block_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *generate_random_texts(80, ["a", "B,", "c", "d"], 60),
        "a " * 50_000,
    ]
    items = [
        *enumerate(generate_random_texts(12, "abcd", 14, seed=3)),
        (3, "ONE"),
        (20, None),
        (21, "?!"),
        (22, "a " * 9),
    ]
    docs_df = documents(spark, texts).withColumn("spans", lit("old"))
    result_df = with_contamination(
        docs_df,
        create_df(spark, items, ITEMS_SCHEMA),
        window=5,
        block_bytes=block_bytes,
    )
    rows = (
        result_df.orderBy("doc_id")
        .select("n_words", "n_hit", "item_ids", "contaminated", "longest_match")
        .collect()
    )
    assert [row[:4] for row in rows] == list(brute_force_contamination(texts, items, 5))
    for text, row in zip(texts[:-1], rows):
        pairs = [(words_of(text), words_of(item)) for _, item in items]
        lengths = [
            (SequenceMatcher(None, a, b).find_longest_match().size, len(b))
            for a, b in pairs
        ]
        assert row.longest_match == max(
            match_len
            for match_len, item_len in lengths
            if match_len >= min(5, item_len)
        )


def test_longest_matches_are_valid_and_maximal(spark):
    texts = generate_random_texts(30, "abc", 20)
    items = generate_random_texts(6, "abcz", 15, seed=1)
    rows = find_longest_matches(
        documents(spark, texts), create_df(spark, enumerate(items), ITEMS_SCHEMA)
    ).collect()
    assert len(rows) == sum(word != "z" for item in items for word in item.split())
    for row in rows:
        suffix = items[int(row.item_id)].split()[row.item_start :]
        assert (
            texts[row.doc_id].split()[row.doc_start :][: row.length]
            == suffix[: row.length]
        )
        assert row.length == len(suffix) or not any(
            " ".join(suffix[: row.length + 1]) in text for text in texts
        )


def test_handles_empty_tables(spark):
    assert (
        with_contamination(
            documents(spark, ["a b"]), create_df(spark, [], ITEMS_SCHEMA)
        )
        .first()
        .contaminated
        is False
    )
    assert with_contamination(
        documents(spark, []), create_df(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()


def test_report_matches_brute_force(spark, sample_dir):
    docs = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    items = [tuple(item.values()) for item in read_table_rows(sample_dir, "benchmark")]
    expected = [
        (
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for n_words, n_hit, item_ids, contaminated in brute_force_contamination(
            [doc["text"] for doc in docs], items, 13
        )
    ]
    assert [
        row[1:6] for row in sorted(document_contamination(spark, sample_dir).collect())
    ] == expected
    assert any(row[-1] for row in expected)
