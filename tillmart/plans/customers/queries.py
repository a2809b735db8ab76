"""Customer reports over the full sales history."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans.customers import activity, value
from tillmart.plans.inputs import read_sales


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime metrics and recency, frequency and spend (RFM) scores for campaign targeting."""
    return value.score_customers(read_sales(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention by monthly acquisition cohort."""
    return activity.cohort_retention(read_sales(spark, data_dir))


def new_versus_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first-day and repeat purchases by year and channel."""
    return activity.new_versus_repeat(read_sales(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customer counts over rolling 3, 6 and 12-month windows."""
    return activity.compute_rolling_activity(read_sales(spark, data_dir))
