"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Codec for tables of full transaction lines, whose IDs and names compress poorly with Spark's default.
LINES_CODEC = "zstd"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillmart-"))
    return sc.getCheckpointDir()


def get_app_scratch_dir(spark: SparkSession) -> str:
    """Return the parent directory of the application's scratch paths, which lets them be cleaned up together."""
    return f"{get_checkpoint_dir(spark)}/tillmart-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique scratch path."""
    return f"{get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str, codec: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    Besides truncating the lineage, this gives Spark accurate size statistics: later joins broadcast the
    table if it is below ``spark.sql.autoBroadcastJoinThreshold``, and shuffle it otherwise.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)
