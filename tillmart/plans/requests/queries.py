"""Batch jobs over the request log in the ``dashboard_requests`` table. Only valid requests are answered."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans.inputs import read_sales, ensure_serving_warehouse
from tillmart.plans.requests import estimates
from tillmart.plans.warehouse import Warehouse
from tillmart.sources.tables import read_table, replace_table, get_table_version


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_requests")


def approx_request_distincts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mergeable sketch summaries of the lines, then estimate each KPI request's counts from those alone."""
    path = Warehouse.at(spark, output_dir).sketches_path
    summaries_df = replace_table(
        estimates.build_sketch_summaries(read_sales(spark, data_dir)), path
    )
    return estimates.estimate_kpis(_read_request_log(spark, data_dir), summaries_df)
