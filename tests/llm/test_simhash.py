import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    create_df,
    split_words,
    read_table_rows,
)
from tillmart.llm.queries import document_duplicate_groups
from tillmart.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    with_fingerprint,
)


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def test_edge_case_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "a tie of votes", "same " * 100_000]
    rows = with_fingerprint(
        documents(spark, texts).withColumnRenamed("doc_id", "fingerprint")
    ).collect()
    assert [row.fingerprint % 2**64 for row in rows] == list(map(fingerprint, texts))


@pytest.mark.parametrize(
    "distance, crowd", [(1, None), (2, None), (2, 6), (3, None), (5, None)]
)
def test_finds_exactly_the_pairs_within_hamming_distance(spark, distance, crowd):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, 2**63, rng.getrandbits(64)]
    for _ in range(300):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    values = sorted(set(values))
    signed_df = create_df(
        spark, zip(np.array(values, np.uint64).view(np.int64)), "fingerprint long"
    )
    actual = {
        tuple(sorted(value % 2**64 for value in row))
        for row in find_near_duplicate_pairs(signed_df, distance, crowd).collect()
    }
    assert actual == {
        (a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= distance
    }


def test_duplicate_groups_match_brute_force(spark, sample_dir):
    fingerprints = {
        doc["doc_id"]: fingerprint(doc["text"])
        for doc in read_table_rows(sample_dir, "documents")
    }
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(document_duplicate_groups(spark, sample_dir).collect()) == expected


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b c d"),
        (3, "A  b c d"),
        (3, "A  b c d"),
        (8, None),
        (7, ""),
        (9, "other"),
        (None, "a b c d"),
    ]
    rows = [(text, "mine", doc_id) for doc_id, text in rows]
    docs_df = create_df(spark, rows, "text string, component_id string, doc_id long")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[1:] for row in deduped_df.orderBy("doc_id").collect()] == [
        ("mine", doc_id) for doc_id in (None, 3, 7, 9)
    ]
