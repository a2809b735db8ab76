"""Deduplication of streaming messages."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_keys(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, regardless of how far apart duplicates arrive. The state stores only the keys.

    Streaming deduplication shuffles every duplicate to the task that owns its key, so a till resending a message
    in a loop would cause severe skew. To limit this, exact duplicates within each Arrow batch are dropped first.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        list(keys)
    )
