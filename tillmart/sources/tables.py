"""Parquet I/O for input tables and for tables maintained by jobs."""

from collections.abc import Callable, Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillmart.operators.frames import union_all
from tillmart.schema import TABLE_TYPES, TRIAL_TYPES, to_ddl
from tillmart.sources.stamps import read_marker, compute_signature, write_marker

# Approximate maximum input size of a micro-batch when a stream processes a backlog.
BATCH_BYTES = 64 * 2**30

# Marker file listing the month partitions that are being replaced.
REPLACEMENT_MARKER = "_replacing"

# A task writes up to this many partitions concurrently, and falls back to sorting its rows if there are more.
MAX_OPEN_FILES = 16
MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(to_ddl((TABLE_TYPES | TRIAL_TYPES)[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def get_table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a version string that changes whenever the input table's files change."""
    return compute_signature(spark, f"{data_dir}/{name}.parquet")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw transaction lines, including duplicates."""
    return read_table(spark, data_dir, "transaction_lines")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    # A glob pattern lets the path refer to either a single file or a directory.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(to_ddl(TABLE_TYPES[name]))
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(pattern)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(columns).limit(0)


def read_if_exists(read: Callable[[], DataFrame]) -> DataFrame | None:
    """Return the result of ``read``, or ``None`` if its path does not exist."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitions(
    df: DataFrame,
    path: str,
    partition_column: str,
    *,
    keep_others: bool = False,
    codec: str | None = None,
) -> None:
    """Overwrite a partitioned table, or only the partitions present in ``df`` if ``keep_others`` is set.

    By default Spark sorts each task's rows by the partition column, which spills on highly compressed input.
    Enabling concurrent output writers avoids this. The setting stays on for the session, since reverting it would
    break a write that another thread has already planned with it. An existing session value is not overridden.
    """
    conf = df.sparkSession.conf
    if conf.get(MAX_OPEN_FILES_SETTING, None) is None:
        conf.set(MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)
    writer = df.write.option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    writer.parquet(
        path, mode="overwrite", partitionBy=partition_column, compression=codec
    )


def collect_months(*dfs: DataFrame) -> set[str]:
    """Collect the distinct ``year_month`` values across the DataFrames."""
    return {
        month
        for (month,) in union_all(df.select("year_month") for df in dfs)
        .distinct()
        .collect()
    }


def repartition_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by month to produce well-sized output files. Large months are split across tasks."""
    return df.hint("rebalance", "year_month")


def write_months(df: DataFrame, path: str, *, keep_others: bool = False) -> None:
    """Overwrite a table partitioned by ``year_month``, or only the months in ``df`` if ``keep_others`` is set."""
    write_partitions(df, path, "year_month", keep_others=keep_others)


def replace_months(df: DataFrame, path: str, months: Collection[str]) -> None:
    """Replace the given ``year_month`` partitions of a table with ``df``.

    Other partitions are untouched, and ``df`` may read from the target table. The data is first written to a
    sibling staging directory, so :func:`finish_replacement` can complete an interrupted replacement.
    """
    spark = df.sparkSession
    write_months(df, f"{path}_staged")
    write_marker(spark, path, " ".join(months), REPLACEMENT_MARKER)
    finish_replacement(spark, path, df.schema.toDDL())


def finish_replacement(spark: SparkSession, path: str, schema: str) -> None:
    """Commit the staged month partitions if a replacement is pending. This operation is idempotent."""
    if months := (read_marker(spark, path, REPLACEMENT_MARKER) or "").split():
        staged_df = spark.read.schema(schema).parquet(f"{path}_staged")
        write_months(staged_df, path, keep_others=True)
        for month in set(months) - collect_months(staged_df):
            staged_df.drop("year_month").limit(0).write.parquet(
                f"{path}/year_month={month}", mode="overwrite"
            )
        write_marker(spark, path, "", REPLACEMENT_MARKER)


def read_months(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table partitioned by ``year_month``, first completing any interrupted replacement."""
    finish_replacement(spark, path, schema)
    return spark.read.schema(schema).parquet(path)
