"""Base class for streaming jobs, providing a job directory, query startup and exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillmart.sources.tables import read_if_exists, create_empty_df

# Defaults, applied only to keys that the session has not set.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Jobs start one at a time, because startup temporarily modifies the shared session config.
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob(ABC):
    spark: SparkSession
    folder: str

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer that defines the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's stored output as of its latest batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query. It stops after the available data unless given a trigger ``interval``, e.g. "1 minute"."""
        writer = self.writer(stream).trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        with _START_LOCK, _override_state_store_conf(self.spark):
            return writer.start(checkpointLocation=self.path("checkpoint"))

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def read(self, table: str, schema: str) -> DataFrame:
        """Read one of the job's tables, or return an empty DataFrame if it does not exist yet."""
        stored_df = read_if_exists(
            lambda: self.spark.read.schema(schema).parquet(self.path(table))
        )
        return create_empty_df(self.spark, schema) if stored_df is None else stored_df

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table with a single file. Intended for tables of bounded size."""
        df.repartition(1).write.parquet(self.path(table), mode="overwrite")

    def append(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Append a batch to a table as its own partition. Replaying the batch overwrites that partition."""
        df.write.parquet(f"{self.path(table)}/batch_id={batch_id}", mode="overwrite")

    def read_batch(self, table: str, schema: str, batch_id: int) -> DataFrame:
        """Read the rows appended by a single batch."""
        return self.read(f"{table}/batch_id={batch_id}", schema)

    def read_batches(self, table: str, schema: str) -> DataFrame:
        """Read all appended rows, including the ``batch_id`` column."""
        return self.read(table, f"{schema}, batch_id bigint")


@contextmanager
def _override_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults. A query copies the config at startup, so reverting is safe."""
    unset_keys = [key for key in STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
