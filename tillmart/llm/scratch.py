"""Scratch tables for jobs that make several expensive passes over the data."""

import uuid

from pyspark.sql import DataFrame

from tillmart.sources.workspace import materialize, new_scratch_path

SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_bucketed(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so later joins and aggregations on that key avoid shuffling it.

    Bucketed writes require a catalog table. The table is dropped afterwards, which leaves its files in place.
    """
    spark = df.sparkSession
    table_name = f"tillmart_{uuid.uuid4().hex}"
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(n_buckets, key).saveAsTable(
        table_name, format="parquet", path=new_scratch_path(spark, purpose)
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def materialize_with_shuffle_cleanup(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` and have Spark delete the job's shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF_KEY)
    conf.set(SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF_KEY, previous_value)
