import gzip
import io
import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.support import create_df
from tillmart.llm.definitions import ARCHIVED_PAGES_SQL
from tillmart.llm.queries import archived_pages
from tillmart.llm.warc import (
    list_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tillmart.llm.warc_format import encode_record, read_records

PAGES_SCHEMA = "page_id long, url string, html string, digest string"
HTML_SAMPLES = [
    None,
    "",
    "é" * 500,
    "é" * 500,
    "x" * 999,
    "x" * 999,
    "é" * 500,
    "\r\n\r\nWARC/1.1\r\n\r\n",
    "long" * 10**6,
]


def resource(block):
    return encode_record({"WARC-Type": "resource"}, block, level=1)


def make_modified_record(old, new):
    return gzip.compress(gzip.decompress(resource(b"second")).replace(old, new))


# These gzip members are intentionally corrupted.
@pytest.mark.parametrize(
    "damaged, error",
    [
        (make_modified_record(b"second", b"secund"), "wrong block digest"),
        (make_modified_record(b"Length: 6", b"Length: 5"), "wrong Content-Length"),
        (make_modified_record(b"WARC/1.1", b"HTTP/1.1"), "not a WARC record"),
        (
            make_modified_record(
                b"WARC-Type", b"WARC-Payload-Digest: md5:00\r\nWARC-Type"
            ),
            "wrong payload digest",
        ),
        (resource(b"second")[:-20], "broken gzip member"),
        (b"junk" * 10_000, "broken gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_read_records_reports_corrupt_record_and_continues(damaged, error):
    large_payload = random.Random(0).randbytes(100_000)
    records = list(
        read_records(
            io.BytesIO(resource(b"first") + damaged + resource(large_payload) + damaged)
        )
    )
    actual = [(record.get("payload"), record.get("error")) for record in records]
    assert actual == [
        (b"first", None),
        (None, error),
        (large_payload, None),
        (None, error),
    ]
    assert (records[1]["offset"], records[1]["length"]) == (
        len(resource(b"first")),
        len(damaged),
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        (page_id, f"http://a.example/{page_id}", html, "mine")
        for page_id, html in enumerate(HTML_SAMPLES)
    ]
    rows += [
        rows[2],
        rows[6],
        (None, None, "é" * 500, None),
        (-1, "http://a.example/x y\r\nPage-ID: 1", "z", None),
    ]
    manifest_df = write_archives(
        create_df(spark, rows, PAGES_SCHEMA), f"file:{tmp_path}/a b", file_bytes=600
    )
    records = resolve_revisits(read_archives(manifest_df), ["payload"]).collect()
    actual = sorted(
        (row.headers.get("page-id", "None"), row.original.payload.decode())
        for row in records
    )
    assert actual == sorted((str(page_id), html or "") for page_id, _, html, _ in rows)
    assert sorted(
        row.headers["page-id"] for row in records if row.record_type == "revisit"
    ) == ["2", "2", "3"]
    for row in records:
        gzip_member = Path(row.path.removeprefix("file:")).read_bytes()[row.offset :][
            : row.length
        ]
        assert gzip.decompress(gzip_member).startswith(b"WARC/1.1\r\n")
    for with_content in (False, True):
        archives_df = list_archives(spark, str(tmp_path), with_content)
        assert read_archives(archives_df).where("error IS NULL").count() == len(rows)


@pytest.mark.parametrize("htmls", [HTML_SAMPLES, []], ids=["odd", "empty"])
def test_archived_pages_matches_sql_definition(spark, tmp_path, htmls):
    pages = create_df(
        spark,
        [(page_id, None, html, None) for page_id, html in enumerate(htmls)],
        PAGES_SCHEMA,
    ).toArrow()
    pq.write_table(pages, tmp_path / "pages.parquet")
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet'")
    expected = connection.execute(ARCHIVED_PAGES_SQL).fetchall()
    assert sorted(archived_pages(spark, str(tmp_path)).collect()) == sorted(expected)
