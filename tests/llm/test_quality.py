from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    split_words,
    generate_random_texts,
    read_table_rows,
)
from tillmart.llm.columns import url_host, url_section
from tillmart.llm.quality_classifier import (
    fit_quality_classifier,
    with_evidence,
    with_pooled_quality,
)
from tillmart.llm.quality_rules import (
    Threshold,
    learn_covering_rules,
    fit_decision_list,
    with_rule_verdicts,
)
from tillmart.llm.queries import document_quality, document_rule_verdicts
from tillmart.llm.text_statistics import SIGNALS

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    ]


def test_counts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "x y",
        "z x y",
        "z",
        *generate_random_texts(200, ["a", "b", "A", "c\n", "#"], 70),
        "so long " * 200_000,
    ]
    rows = (
        with_rule_verdicts(documents(spark, texts).withColumn("KEPT", lit("old")), [])
        .drop("text")
        .collect()
    )
    assert [[row[name] for name in BASE_COLUMNS] for row in rows] == [
        reference_base_counts(text) for text in texts
    ]
    assert all(row.kept != row.base_failed for row in rows)


def test_sequential_covering_recovers_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    signals = rng.random((3000, len(SIGNALS)))
    is_low_quality = ((signals[:, 0] > 0.6) & (signals[:, 1] <= 0.5)) | (
        signals[:, 2] > 0.9
    )
    rules = learn_covering_rules(
        signals, is_low_quality ^ (rng.random(len(is_low_quality)) < 0.03)
    )
    columns = dict(zip(SIGNALS, signals.T))
    rejected = np.any(
        [
            np.all([cond.holds(columns[cond.name]) for cond in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (rejected == is_low_quality).mean() > 0.98
    assert sum(map(len, rules)) <= 12


def test_reports_first_matching_rule(spark):
    mostly_symbols = (
        Threshold("symbol_share", True, 0.5),
        Threshold("log_words", False, 9),
    )
    rules = [mostly_symbols, (Threshold("log_words", True, 1),)]
    rows = with_rule_verdicts(
        documents(spark, ["# # #", "a b c", "a"]), rules
    ).collect()
    assert [row.rule for row in rows] == [
        "symbol_share > 0.5 and log_words <= 9",
        "log_words > 1",
        None,
    ]


def test_classifier_and_rules_match_held_out_labels(spark, sample_dir):
    labels = {
        label["doc_id"]: bool(label["quality"])
        for label in read_table_rows(sample_dir, "labels")
    }
    scored_rows = [
        row
        for row in document_quality(spark, sample_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in scored_rows]) > 0.96

    rule_results = {
        row.doc_id: row for row in document_rule_verdicts(spark, sample_dir).collect()
    }
    held_out_rows = [rule_results[row.doc_id] for row in scored_rows]
    assert (
        np.mean(
            [
                row.kept == labels[row.doc_id]
                for row in held_out_rows
                if not row.base_failed
            ]
        )
        > 0.96
    )
    for doc in read_table_rows(sample_dir, "documents"):
        assert [
            rule_results[doc["doc_id"]][name] for name in BASE_COLUMNS
        ] == reference_base_counts(doc["text"])


def test_site_priors_resolve_borderline_documents_and_shrink_for_small_sites(spark):
    sites = {f"good{number}.example/a": (40, 0.95) for number in range(6)}
    sites |= {
        "spam.example/a": (40, 0.05),
        "tiny.example/a": (1, 0.05),
        "good0.example/forum": (40, 0.05),
    }
    rows = [
        (f"//{site}/", p, np.log(p / (1 - p)), None)
        for site, (n, p) in sites.items()
        for _ in range(n)
    ]
    test_sites = [*sites, "spam.example/new", "new.example/a"]
    rows += [(f"https://{site}/page", 0.5, 0.0, site) for site in test_sites] + [
        (None, None, None, "blank")
    ]
    scored_df = create_df(
        spark, rows, "url string, text_score double, evidence double, good string"
    )
    pooled_df = with_pooled_quality(scored_df, url_host("url"), url_section("url"))
    assert pooled_df.columns == [*scored_df.columns, "site_prior", "score", "kept"]
    rows_by_site = {row.good: row for row in pooled_df.collect()}
    priors = {site: row.site_prior for site, row in rows_by_site.items()}
    assert (
        priors["spam.example/a"]
        < priors["tiny.example/a"]
        < priors["new.example/a"]
        < priors["good1.example/a"]
    )
    assert priors["new.example/a"] == pytest.approx(
        np.mean([row[1] for row in rows[:-1]])
    )
    assert (
        rows_by_site["good0.example/a"].kept
        and not rows_by_site["good0.example/forum"].kept
    )
    assert not rows_by_site["spam.example/new"].kept
    assert (rows_by_site["blank"].score, rows_by_site["blank"].kept) == (0, False)


def test_keeps_all_non_blank_texts_when_labels_are_missing(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    labels_df = create_df(spark, [(3, None)], "doc_id long, quality int")
    assert fit_decision_list(docs_df, labels_df) == []
    null_col = lit(None).cast("string")
    rows = with_pooled_quality(
        with_evidence(docs_df, fit_quality_classifier(docs_df, labels_df)),
        null_col,
        null_col,
    ).collect()
    assert {row.text: row.kept for row in rows} == {
        text: bool(split_words(text)) for text in EDGE_CASE_TEXTS
    }
