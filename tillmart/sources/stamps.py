"""Marker files that record that a table is complete and which source version it was built from.

A marker is written to the table's directory after the data, and overwriting the table deletes it. Readers ignore
it because its name starts with an underscore.
"""

from collections import defaultdict
from collections.abc import Callable
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    count,
    format_string,
    regexp_extract,
    xxhash64,
    zeroifnull,
)

SOURCE_SIGNATURE_MARKER = "_built_from"

# One lock per table, so concurrent jobs in the same application wait for the first to build it.
_BUILD_LOCKS = defaultdict(Lock)


def compute_signature(spark: SparkSession, path: str) -> str:
    """Return a signature that changes when a file under ``path`` is added, removed or modified. Reads only metadata."""
    return _list_files(spark, path).agg(_signature_expr()).first()[0]


def compute_partition_signatures(
    spark: SparkSession, path: str, partition_column: str
) -> dict[str, str]:
    """Return a signature for each partition value of the table at ``path``. See :func:`compute_signature`."""
    partition_value = regexp_extract("path", f"/{partition_column}=([^/]*)/[^/]*$", 1)
    return dict(
        _list_files(spark, path)
        .where(partition_value != "")
        .groupBy(partition_value)
        .agg(_signature_expr())
        .collect()
    )


def read_marker(
    spark: SparkSession, table_dir: str, name: str = SOURCE_SIGNATURE_MARKER
) -> str | None:
    """Return the marker's contents, or ``None`` if it is missing or only partially written."""
    fs, path = _resolve_filesystem(spark, f"{table_dir}/{name}")
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        text = bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
    return text[:-1] if text.endswith("\n") else None


def write_marker(
    spark: SparkSession, table_dir: str, text: str, name: str = SOURCE_SIGNATURE_MARKER
) -> None:
    fs, path = _resolve_filesystem(spark, f"{table_dir}/{name}")
    stream = fs.create(path)
    try:
        stream.write(f"{text}\n".encode())
    finally:
        stream.close()


def rebuild_if_stale(
    spark: SparkSession,
    table_dir: str,
    source_signature: str,
    build: Callable[[], object],
) -> None:
    """Call ``build`` to overwrite ``table_dir`` unless it holds a complete table matching ``source_signature``."""
    with _BUILD_LOCKS[table_dir]:
        if read_marker(spark, table_dir) != source_signature:
            build()
            write_marker(spark, table_dir, source_signature)


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True)


def _signature_expr() -> Column:
    combined_hash = zeroifnull(bit_xor(xxhash64("path", "length", "modificationTime")))
    return format_string("%d-%016x", count("*"), combined_hash)


def _resolve_filesystem(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
