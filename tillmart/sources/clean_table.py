"""Read and write the clean table."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.schema import CLEAN_COLUMNS, CLEAN_TYPES, to_ddl
from tillmart.sources.tables import write_partitions
from tillmart.sources.workspace import LINES_CODEC


def write_clean_table(clean_df: DataFrame, path: str) -> None:
    """Overwrite the clean table, partitioned by year so that month filters benefit from partition pruning.

    Cleaning leaves the rows clustered by date, so these filters also skip Parquet pages of other months.
    """
    write_partitions(clean_df, path, "order_year", codec=LINES_CODEC)


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(to_ddl(CLEAN_TYPES)).parquet(path).selectExpr(*CLEAN_COLUMNS)
    )
