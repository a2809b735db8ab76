"""Queries for the dashboard export, filter bar and filtered views."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators.selection import Selection
from tillmart.plans.dashboard import cube, filters
from tillmart.plans.inputs import read_sales, ensure_serving_warehouse
from tillmart.plans.marts.catalog import build_marts
from tillmart.plans.warehouse import Warehouse
from tillmart.sources.json_exports import read_documents
from tillmart.sources.tables import replace_table


def kpis_with_previous(
    spark: SparkSession,
    data_dir: str,
    start: str | None = "2025-07",
    end: str | None = "2025-12",
    category: str | None = "Cycling",
    channel: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the KPIs for the given filters, with the previous period for comparison."""
    selection = Selection(start, end, category, channel)
    warehouse = ensure_serving_warehouse(spark, data_dir, output_dir)
    return filters.kpis_with_previous(
        warehouse.sales(), selection, warehouse.month_span()
    )


def filter_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the month, category and channel filters."""
    return filters.build_filter_options(read_sales(spark, data_dir))


def trailing_month_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month range and KPIs for each filter bar preset."""
    return filters.build_trailing_presets(read_sales(spark, data_dir))


def filter_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Precompute and store KPIs for every single-month and all-month selection, so each can be served by lookup."""
    return replace_table(
        cube.filter_cube(read_sales(spark, data_dir)),
        Warehouse.at(spark, output_dir).cube_path,
    )
