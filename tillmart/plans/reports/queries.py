"""Management report queries over all transaction lines."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans.inputs import read_sales
from tillmart.plans.reports import (
    operations,
    periods,
    promotions,
    returns,
    shares,
    trials,
)
from tillmart.sources.tables import read_lines, read_table


def annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly results and growth. Orders and customers are distinct counts per year, not sums of monthly counts."""
    return periods.annual_summary(read_sales(spark, data_dir))


def quarter_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each year's sales by quarter."""
    return periods.quarter_seasonality(read_sales(spark, data_dir))


def watch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check margin, returns, B2B share, rating and discounting against their targets, monthly and overall."""
    return periods.watch_metrics(read_sales(spark, data_dir))


def country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales to the region, country and grand total levels."""
    return shares.country_rollup(read_sales(spark, data_dir))


def dimension_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of sales for each category, age group, channel and segment."""
    return shares.dimension_shares(read_sales(spark, data_dir))


def product_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how concentrated revenue is among the top products."""
    return shares.product_concentration(read_sales(spark, data_dir))


def label_group_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shares by return reason group (e.g. quality faults) and payment group (e.g. digital wallets)."""
    return shares.label_group_shares(read_sales(spark, data_dir))


def delivery_tier_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the return rate and the value of late-delivery returns for each delivery tier."""
    return operations.delivery_tier_returns(read_sales(spark, data_dir))


def weekday_day_part_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's sales by weekday and day part, for staff planning."""
    return operations.weekday_day_part_sales(read_sales(spark, data_dir))


def low_stock_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List low-stock products per store, with recent units sold to prioritize restocking."""
    return operations.low_stock_positions(read_lines(spark, data_dir))


def promotion_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly sales, discounts and margin per promotion code, including sales without a code."""
    return promotions.promotion_performance(read_sales(spark, data_dir))


def promotion_incremental_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each code's incremental revenue and return on discount against matched orders without a code."""
    return promotions.incremental_revenue(read_sales(spark, data_dir))


def promotion_trial_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each code's causal effect on orders, revenue and profit against a randomized holdout group."""
    offers_df, trial_sales_df = (
        read_table(spark, data_dir, name)
        for name in ("promotion_offers", "trial_sales")
    )
    return trials.estimate_trial_effects(offers_df, trial_sales_df)


def delivery_delay_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's delivery delays, adjusted for shipping method and season, and the value of resulting returns."""
    return returns.find_delay_hotspots(read_sales(spark, data_dir))


def product_return_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag products with a significantly elevated return rate, and report their top return reason."""
    return returns.audit_returns(read_sales(spark, data_dir))
