"""Dashboard mart queries over all sales lines."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans.inputs import read_sales
from tillmart.plans.marts import charts
from tillmart.plans.marts.catalog import (
    FULFILLMENT_LISTS,
    MARTS,
    build_marts,
    fulfillment,
)


def mart_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of overall KPIs: totals, distinct counts, averages and rates."""
    return MARTS["kpis"].table(read_sales(spark, data_dir))


def mart_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per booking month, oldest first, for the trend chart."""
    return MARTS["monthly"].table(read_sales(spark, data_dir))


def mart_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit and return rate per product category."""
    return MARTS["categories"].table(read_sales(spark, data_dir))


def mart_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and average list price per category and subcategory."""
    return MARTS["subcategories"].table(read_sales(spark, data_dir))


def mart_regional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, customer count and average order value per country and region."""
    return MARTS["regional"].table(read_sales(spark, data_dir))


def mart_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, average delivery time and revenue share per sales channel."""
    return MARTS["channels"].table(read_sales(spark, data_dir))


def mart_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and sales per segment. A customer can be counted in multiple segments."""
    return MARTS["segments"].table(read_sales(spark, data_dir))


def mart_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, revenue and average rating per age group and gender."""
    return MARTS["demographics"].table(read_sales(spark, data_dir))


def mart_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, revenue and transaction share per standardized payment method."""
    return MARTS["payments"].table(read_sales(spark, data_dir))


def mart_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return MARTS["top_products"].table(read_sales(spark, data_dir))


def mart_return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of returned lines per reason, most frequent first."""
    return MARTS["return_reasons"].table(read_sales(spark, data_dir))


def mart_delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and average delivery days per delivery speed category."""
    return MARTS["delivery_speed"].table(read_sales(spark, data_dir))


def mart_shipping_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, average delivery days and revenue per shipping method."""
    return MARTS["shipping_methods"].table(read_sales(spark, data_dir))


def fulfillment_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest the return reason, delivery speed and shipping method marts in a single dashboard record."""
    return fulfillment(build_marts(read_sales(spark, data_dir), FULFILLMENT_LISTS))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in the four main KPIs."""
    return charts.compute_month_over_month(read_sales(spark, data_dir))


def monthly_sparklines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four monthly sparkline series for the KPI cards."""
    return charts.build_sparklines(read_sales(spark, data_dir))


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten regions by revenue across all countries, for the regions bar chart."""
    return charts.top_regions(read_sales(spark, data_dir))


def demographics_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per age group, pivoted by gender."""
    return charts.pivot_demographics(read_sales(spark, data_dir))


def chart_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value and percentage of each slice in the three pie charts."""
    return charts.compute_pie_slices(read_sales(spark, data_dir))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether any mart drops or double-counts revenue. Review this before publishing."""
    return charts.reconcile_marts(read_sales(spark, data_dir))
