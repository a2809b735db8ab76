"""Write web pages to WARC archives and read archives into a DataFrame.

Each task streams whole ``.warc.gz`` files through Arrow's filesystem API, so archives may be on a shared mount, HDFS,
S3, GCS or Azure. Each task attempt writes its own files, and the materialized manifest lists only those from attempts
that Spark accepted. Readers that use the manifest therefore see no missing or duplicate records after a retry.
"""

import io
import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, struct, unhex

from tillmart.llm.arrays import iter_record_batches
from tillmart.llm.columns import ddl_to_arrow_schema
from tillmart.llm.warc_format import (
    encode_record,
    compute_labelled_digest,
    read_records,
)
from tillmart.operators.hot_keys import salted_lookup
from tillmart.sources.workspace import materialize

MANIFEST_SCHEMA = "path string, n_records long, n_bytes long"
RECORD_SCHEMA = (
    "path string, offset long, length long, record_type string, record_id string, refers_to_id string, url string,"
    " headers map<string, string>, payload binary, error string"
)
MIN_REVISIT_BYTES = 1000
FILE_BYTES = 2**30

HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The WARC 1.1 profile URI for a revisit whose payload is identical to an earlier one.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    level: int = 3,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to new files and return a manifest (``MANIFEST_SCHEMA``).

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id is written as a response and the others as revisits of it. A row with a
    null id is always a response, and duplicate rows produce duplicate records. The id is stored in the ``Page-ID``
    header. A null URL becomes ``about:blank``, and spaces and control characters in a URL are percent-encoded.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    )
    captures = captures.withColumn("digest", unhex(sha2("payload", 256)))
    # Include page_id in the join key so that copies of one payload do not all land in the same task.
    captures = captures.join(
        _find_revisits(captures, min_revisit_bytes), ["page_id", "digest"], "left"
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    encode = partial(_encode_capture, crawl=uuid.uuid4(), date=date, level=level)
    return materialize(
        captures.mapInArrow(
            partial(_write_partition, encode, folder, file_bytes), MANIFEST_SCHEMA
        ),
        "warc-manifest",
    )


def list_archives(
    spark: SparkSession, folder: str, with_content: bool = False
) -> DataFrame:
    """Recursively list the ``.warc.gz`` files under ``folder``.

    Set ``with_content`` to read from storage that only Spark can access. Spark then loads each file fully into memory.
    """
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select("path", "content") if with_content else files.select("path")


def read_archives(files: DataFrame) -> DataFrame:
    """Read the files listed by a manifest or ``list_archives`` into a DataFrame with ``RECORD_SCHEMA``.

    Lengths and digests are verified. A corrupt record produces a row with ``error`` set, and later records are still
    read. Revisits have no payload; see ``resolve_revisits``. Payloads are returned as transmitted.
    """
    if "content" in files.columns:
        files = files.select("path", "content")
    else:
        files = files.select("path").where(col("path").isNotNull())
        files = files.repartitionByRange(max(files.count(), 1), "path")
    return files.mapInArrow(
        partial(_read_partition, ddl_to_arrow_schema(RECORD_SCHEMA)), RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add or replace ``original``, a struct of ``columns`` from the response that holds each record's payload.

    A response resolves to itself unless it refers to another record. ``original`` is null if the referenced response
    is missing. The records are materialized once, so drop the payload first unless it is in ``columns``.
    """
    records = materialize(records.drop("original"), "warc-records")
    responses = records.where("record_type = 'response'").dropDuplicates(["record_id"])
    responses = materialize(
        responses.select("record_id", struct(*columns).alias("wanted")), "responses"
    )
    resolved = salted_lookup(
        records, coalesce("refers_to_id", "record_id"), responses, "original"
    )
    return resolved.withColumn("original", col("original.wanted"))


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    candidates = materialize(
        captures.where(length("payload") >= min_bytes).select("page_id", "digest"),
        "digests",
    )
    digest_groups = candidates.groupBy("digest").agg(
        F.max("page_id").alias("original_id"), count("*").alias("copies")
    )
    originals = materialize(digest_groups.where("copies > 1"), "originals")
    joined = salted_lookup(
        candidates,
        col("digest"),
        originals,
        "found",
        counts=originals.select("digest", "copies"),
    )
    revisits = joined.select("page_id", "digest", "found.original_id").where(
        "page_id != original_id"
    )
    return materialize(revisits.distinct(), "revisits")


def _encode_capture(capture: dict, crawl: uuid.UUID, date: str, level: int) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"{page_id} {capture['digest'].hex()}"
        return f"<{uuid.uuid5(crawl, name).urn}>"

    payload = capture["payload"]
    is_revisit = capture["original_id"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(capture["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": INVALID_HEADER_CHARS.sub(
            lambda match: quote(match[0]), capture["url"] or "about:blank"
        ),
        "WARC-Refers-To": (
            make_record_id(capture["original_id"]) if is_revisit else None
        ),
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Payload-Digest": compute_labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture["page_id"],
    }
    return encode_record(
        headers,
        HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload),
        level,
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and the path within it."""
    if path.startswith("file:") or "://" not in path:
        return LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def _write_partition(
    encode, folder: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gzip_members = (
        encode(capture) for batch in batches for capture in batch.to_pylist()
    )
    for first_member in gzip_members:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        fs, fs_path = _resolve_filesystem(path)
        fs.create_dir(fs_path.rpartition("/")[0])
        manifest_entry = {"path": path, "n_records": 0, "n_bytes": 0}
        with fs.open_output_stream(
            fs_path, compression=None, buffer_size=2**20
        ) as archive:
            for member in chain([first_member], gzip_members):
                manifest_entry["n_records"] += 1
                manifest_entry["n_bytes"] += archive.write(member)
                if manifest_entry["n_bytes"] >= file_bytes:
                    break
        yield pa.RecordBatch.from_pylist([manifest_entry])


def _open_archive(file: dict):
    if "content" in file:
        return io.BytesIO(file["content"])
    fs, fs_path = _resolve_filesystem(file["path"])
    return io.BufferedReader(fs.open_input_file(fs_path), 2**22)


def _read_partition(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            with _open_archive(file) as stream:
                records = (
                    record | {"path": file["path"]} for record in read_records(stream)
                )
                yield from iter_record_batches(records, schema, "payload")
