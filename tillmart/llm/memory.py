"""Utilities to reduce executor memory overhead outside the JVM heap. None of them affect results."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 5 * 2**20

Batches = Iterator[pa.RecordBatch]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES`` for the rest of the session, unless a limit is already set.

    By default a batch of documents is tens of megabytes, and each task holds two copies off-heap and one in Python.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def with_memory_release(
    func: Callable[[Batches], Batches],
) -> Callable[[Batches], Batches]:
    """Wrap a ``mapInArrow`` function so that it releases freed memory to the OS when it finishes.

    Spark reuses Python workers, whose allocators would otherwise retain a task's peak memory across later jobs.
    """

    def wrapper(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(0)

    return wrapper
