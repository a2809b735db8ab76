"""Queries for the models trained on the transaction lines."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans.inputs import read_sales
from tillmart.plans.models.churn import predict_churn_risk
from tillmart.plans.models.clusters import cluster_customers
from tillmart.plans.models.discounts import regress_margin_on_discount
from tillmart.plans.models.forecast import forecast_revenue
from tillmart.plans.models.line_models import predict_ratings, predict_return_risk
from tillmart.plans.models.targeting import extra_orders
from tillmart.sources.tables import read_lines, read_table


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into five k-means clusters by purchase behavior."""
    return cluster_customers(read_sales(spark, data_dir))


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict return risk for lines from 2025 onward, training on earlier years. Includes the actual outcome."""
    return predict_return_risk(read_lines(spark, data_dir))


def rating_fill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ratings, and score rated lines from 2025 onward as a holdout set."""
    return predict_ratings(read_lines(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of revenue per category, with a backtest on the last six months."""
    return forecast_revenue(read_sales(spark, data_dir))


def discount_margin_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's margin change per discount point and its break-even discount."""
    return regress_margin_on_discount(read_sales(spark, data_dir))


def customer_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of no purchase in the next six months, with a backtest on the last six."""
    return predict_churn_risk(read_sales(spark, data_dir))


def promotion_targeting_model(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-07-01"
) -> DataFrame:
    """Predict incremental orders for each offer on or after ``cutoff``, training on earlier trials."""
    offers_df, sales_df = (
        read_table(spark, data_dir, name)
        for name in ("promotion_offers", "trial_sales")
    )
    return extra_orders(offers_df, sales_df, read_lines(spark, data_dir), cutoff)
