"""Read sales from a raw data directory or a warehouse."""

from pyspark.sql import SparkSession

from tillmart.operators.sales import Sales
from tillmart.plans.warehouse import Warehouse
from tillmart.sources.tables import read_if_exists, read_lines, get_table_version
from tillmart.sources.workspace import get_app_scratch_dir


def read_sales(spark: SparkSession, data_dir: str) -> Sales:
    """Read and clean the raw lines in ``data_dir``, falling back to its clean table if it is a warehouse.

    Both sources give the same results. Prefer the clean table when running many reports, since each report
    then reads only the columns it needs and skips deduplication.
    """
    if (raw := read_if_exists(lambda: read_lines(spark, data_dir))) is not None:
        return Sales.from_raw(raw)
    if (clean := read_if_exists(Warehouse(spark, data_dir).clean_table)) is not None:
        return Sales.from_clean(clean)
    raise FileNotFoundError(
        f"{data_dir} holds neither transaction_lines.parquet nor a clean table."
    )


def ensure_serving_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Warehouse:
    """Return a warehouse with an up-to-date clean table for ``data_dir``, or ``data_dir`` itself if it is a warehouse.

    The table is rebuilt only if there is no complete build from the same input files. Without ``output_dir``, it
    is written to the scratch directory, where later jobs in the same application can reuse it.
    """
    if (raw := read_if_exists(lambda: read_lines(spark, data_dir))) is None:
        return Warehouse(spark, data_dir)
    source_version = get_table_version(spark, data_dir, "transaction_lines")
    warehouse = Warehouse(
        spark, output_dir or f"{get_app_scratch_dir(spark)}/warehouse-{source_version}"
    )
    warehouse.rebuild_clean_table(raw, source_version)
    return warehouse
