"""Basket analysis over all orders."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans.baskets import affinity
from tillmart.plans.inputs import read_sales


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that share at least three orders, with their lift, as cross-selling candidates."""
    return affinity.find_product_pairs(read_sales(spark, data_dir))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of products linked by frequent co-purchases, to shelve or promote together."""
    return affinity.find_product_families(read_sales(spark, data_dir))
