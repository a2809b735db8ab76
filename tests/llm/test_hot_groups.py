"""Salting a site, host, payload or fingerprint changes no result."""

import pytest

from tests.support import assert_same_rows, settings
from tillmart.llm import html_extraction, quality_classifier, queries, simhash, warc
from tillmart.operators.hot_keys import salted_lookup

QUERIES = {
    quality_classifier: queries.document_quality,
    html_extraction: queries.page_texts,
    warc: queries.archived_pages,
    simhash: queries.document_duplicate_groups,
}


def salt_every_repeated_key(rows, key, table, name, hot_rows=None, counts=None):
    return salted_lookup(
        rows.repartition(3), key, table, name, hot_rows=1, counts=counts
    )


@pytest.mark.parametrize("operator", QUERIES, ids=lambda operator: operator.__name__)
def test_salted_and_plain_joins_agree(spark, data_root, monkeypatch, operator):
    def run():
        return list(
            map(list, QUERIES[operator](spark, f"{data_root}/sf0.001").collect())
        )

    expected = run()
    monkeypatch.setattr(operator, "salted_lookup", salt_every_repeated_key)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(run(), expected, tolerance=1e-9)
