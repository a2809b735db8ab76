import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, create_df, read_table_rows
from tillmart.llm.packing import assemble_sequences, pack_pieces
from tillmart.llm.packing_plan import best_fit_decreasing, plan_sequences
from tillmart.llm.queries import packing_manifest
from tillmart.llm.tokenizing import default_tokenizer_path, tokenize_into_pieces


def reference_pieces(tokenizer_path, docs, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, stop in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(stop - capacity, 0)
            yield doc_id, piece_index, start, stop - start, np.array(
                token_ids[start:stop], "<u4"
            ).tobytes()


def count_gapless_sequences(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, vocabulary):
    rng = random.Random(0)
    fragments = [*"   \n\t\r\x0b\x1c\x85 　​ab'1.é漢🙂", "'s", "'ll", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(600)),
        "x" * 5000,
        "so long " * 5000,
    ]
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    pieces = tokenize_into_pieces(
        documents(spark, texts).coalesce(2), tokenizer_path, capacity=16
    ).collect()
    assert pieces == list(reference_pieces(tokenizer_path, enumerate(texts), 16))


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_assigns_each_piece_exactly_once(length_counts):
    assigned_counts = Counter()
    for pattern, n_sequences in plan_sequences(length_counts, 40):
        assert 0 < sum(pattern.elements()) <= 40 and n_sequences > 0
        assigned_counts.update(
            {length: count * n_sequences for length, count in pattern.items()}
        )
    assert assigned_counts == length_counts


def test_exact_fit_uses_fewer_sequences_than_best_fit():
    length_counts = {44: 6, 28: 12}
    assert (
        sum(n_sequences for _, n_sequences in plan_sequences(length_counts, 100)) == 6
    )
    assert (
        sum(n_sequences for _, n_sequences in best_fit_decreasing(length_counts, 100))
        == 7
    )


def test_assembled_sequences_preserve_all_pieces(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *((99, "hot") for _ in range(50)),
    ]
    pieces_df = tokenize_into_pieces(
        create_df(spark, docs, "doc_id long, text string").coalesce(2),
        default_tokenizer_path(),
        capacity=8,
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"offset": lit("old"), "rank": lit("mine")}), capacity=8
    )
    assert packed_df.columns == [*pieces_df.columns, "rank", "sequence_id", "offset"]
    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == count_gapless_sequences(packed_df.collect(), 8)
    actual = [
        (p.doc_id, p.piece, row.ids[4 * p.offset :][: 4 * p.length])
        for row in sequences
        for p in row.pieces
    ]
    assert Counter(actual) == Counter(
        (*piece[:2], piece[4])
        for piece in reference_pieces(default_tokenizer_path(), docs, 8)
    )


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_df(
                spark, [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            capacity=8,
        )


def test_manifest_is_complete_with_minimal_padding(spark, data_root):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_table_rows(f"{data_root}/sf0.001", "documents")
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(default_tokenizer_path(), docs, 2048)
    ]
    rows = packing_manifest(spark, f"{data_root}/sf0.001").collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        count_gapless_sequences(rows, 2048)
        <= sum(row.length for row in rows) / 2048 + 2
    )
