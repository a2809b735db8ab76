import pyarrow as pa

from tillmart.llm.memory import (
    BATCH_BYTES,
    BATCH_BYTES_CONF_KEY,
    with_memory_release,
    limit_arrow_batch_size,
)

TEXT_BYTES = 100_000


def test_limits_arrow_batch_size_without_data_loss(spark):
    session = spark.newSession()
    limit_arrow_batch_size(session)

    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [sum(map(len, batch["text"].to_pylist()))]})

    texts_df = session.range(150, numPartitions=1).selectExpr(
        f"rpad(string(id), {TEXT_BYTES}, 'x') AS text"
    )
    sizes = [
        row.bytes
        for row in texts_df.mapInArrow(
            with_memory_release(measure_batch_sizes), "bytes long"
        ).collect()
    ]
    assert sum(sizes) == 150 * TEXT_BYTES
    assert max(sizes) <= BATCH_BYTES + TEXT_BYTES


def test_preserves_configured_batch_size_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF_KEY, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONF_KEY) == "32m"
