from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    create_df,
    generate_random_texts,
    read_table_rows,
)
from tillmart.llm.language_id import (
    LanguageIdModel,
    fit_language_id_model,
    make_codewords,
    with_language,
)
from tillmart.llm.queries import document_languages

WORDS = {
    "aa": ["kala", "mana", "taka"],
    "ii": ["tivi", "risi", "pilli"],
    "ru": ["мир", "дом", "лес"],
}


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 20, 200])
def test_codeword_hamming_distance_exceeds_half_length(languages):
    codewords = make_codewords(languages)
    assert (
        min((a != b).sum() for a, b in combinations(codewords, 2))
        > codewords.shape[1] / 2
    )
    assert (np.ptp(codewords, axis=0) == 2).all()


def test_decoding_corrects_bit_errors():
    codewords = make_codewords(5)
    model = LanguageIdModel(
        tuple("abcde"),
        codewords,
        None,
        np.full(codewords.shape, 1 / codewords.shape[1]),
    )
    margins = 3 * codewords
    margins[:, :3] *= -1
    assert model.decode(margins).argmax(axis=1).tolist() == [0, 1, 2, 3, 4]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(sample_dir, "documents")
    }
    rows = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.96
    )


def test_handles_edge_cases_and_single_example_language(spark):
    rows = [
        (lang, text)
        for lang in ("aa", "ii")
        for text in generate_random_texts(20, WORDS[lang], 30)
    ]
    rows += [("ru", "мир дом лес"), (None, "kala"), ("aa", None), ("ii", "123")]
    model = fit_language_id_model(
        create_df(spark, rows, "lang string, text string"), texts_per_language=10
    )
    texts = [
        None,
        "",
        "12 !?",
        "KALA",
        "KALA",
        "ДОМ",
        "kala " * 9 + "tivi " * 100_000,
        "漢字",
    ]
    docs_df = create_df(
        spark, [(text, "old") for text in texts], "text string, Score string"
    )
    result_df = with_language(docs_df, model, min_lead=0.5)
    assert result_df.columns == ["text", "lang_pred", "score", "ambiguous"]
    rows = result_df.collect()
    assert [row.lang_pred for row in rows[:-1]] == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "ru",
        "ii",
    ]
    assert [row.ambiguous for row in rows] == [True] * 3 + [False] * 4 + [True]
    assert with_language(docs_df.limit(0), model).isEmpty()


def test_duplicates_and_non_alphabetic_texts_do_not_reduce_training_sample(spark):
    rows = [
        (lang, text)
        for lang, words in WORDS.items()
        for text in generate_random_texts(30, words, 30)
    ]
    noise_rows = [rows[0]] * 20_000 + [("ii", str(number)) for number in range(20_000)]
    baseline_model, noisy_model = (
        fit_language_id_model(
            create_df(spark, docs, "lang string, text string"), texts_per_language=10
        )
        for docs in (rows, rows + noise_rows)
    )
    predictions = with_language(
        documents(spark, [" ".join(words) for words in WORDS.values()]), noisy_model
    ).collect()
    assert [row.lang_pred for row in predictions] == list(WORDS)
    assert np.array_equal(noisy_model.weights, baseline_model.weights)


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0, True)), ([("aa", "kala")], ("aa", 1.0, False))]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_id_model(create_df(spark, rows, "lang string, text string"))
    assert with_language(documents(spark, ["word"]), model).first()[2:] == expected
