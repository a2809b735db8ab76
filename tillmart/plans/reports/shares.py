"""Share-of-total reports by country, customer group, product and label."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when, zeroifnull

from tillmart.functions.labels import mart_payment_label, remap_label
from tillmart.functions.numbers import percent
from tillmart.operators.groupings import aggregate_by_level
from tillmart.operators.measures import measures, totals, with_share
from tillmart.operators.ranking import BLOCK_ROWS, with_running_sums
from tillmart.operators.sales import Sales
from tillmart.sources.workspace import materialize

DIMENSIONS = {
    "category": "product_category",
    "age_group": "age_group",
    "channel": "sales_channel",
    "segment": "customer_segment",
}

# Mappings from labels to their reporting groups.
REASON_GROUPS = {"Damaged": "Quality Fault", "Defective": "Quality Fault"}
PAYMENT_GROUPS = {"PayPal": "Digital Wallet", "Apple Pay": "Digital Wallet"}


def _share_of_total_level(name: str) -> Column:
    """Express a column as a percentage of its grand total. The window sees only one aggregated row per label."""
    grand_total = F.max(when(col("level") == "total", col(name))).over(
        Window.partitionBy()
    )
    return percent(col(name), grand_total)


def country_rollup(sales: Sales) -> DataFrame:
    """Roll up sales by region, country and grand total, computing distinct counts separately at each level."""
    measure_names = ("revenue", "profit", "orders_count", "customers_count")
    levels = {"region": ["country", "region"], "country": ["country"], "total": []}
    return aggregate_by_level(sales, levels, measure_names).select(
        col("level").alias("rollup_level"),
        col("key_1").alias("country"),
        col("key_2").alias("region"),
        *measures(*measure_names),
        _share_of_total_level("revenue").alias("share_pct"),
    )


def dimension_shares(sales: Sales) -> DataFrame:
    """Compute the share of total revenue, orders and customers for each dimension and label.

    An order or customer can count under multiple labels, so those shares may sum to more than 100%.
    """
    share_aliases = {
        "revenue": "revenue_pct",
        "orders_count": "orders_pct",
        "customers_count": "customers_pct",
    }
    levels = {dimension: [column] for dimension, column in DIMENSIONS.items()} | {
        "total": []
    }
    return (
        aggregate_by_level(sales, levels, list(share_aliases))
        .select(
            col("level").alias("dimension"),
            col("key_1").alias("group_label"),
            *measures(*share_aliases),
            *(
                _share_of_total_level(name).alias(alias)
                for name, alias in share_aliases.items()
            ),
            *measures("aov"),
        )
        .where("dimension != 'total'")
    )


def product_concentration(sales: Sales, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rank all products by revenue, with individual and cumulative revenue shares."""
    products_df = materialize(totals(sales, ["product_id"], ["revenue"]), "products")
    revenue = col("revenue")
    running_sum_terms = {"revenue_rank": lit(1), "revenue_so_far": revenue}
    ranked_df = with_running_sums(
        products_df, [], [-revenue, col("product_id")], running_sum_terms, block_rows
    )

    def compute_share_pct(name: str) -> Column:
        return zeroifnull(try_divide(col(name).cast("double") * 100, "overall"))

    return ranked_df.withColumn(
        "overall", products_df.agg(F.sum(revenue).cast("double")).scalar()
    ).select(
        "product_id",
        *measures("revenue"),
        "revenue_rank",
        compute_share_pct("revenue").alias("share_pct"),
        compute_share_pct("revenue_so_far").alias("cumulative_pct"),
    )


def label_group_shares(sales: Sales) -> DataFrame:
    """Compute each reason group's share of returned lines and each payment group's share of transactions."""
    returns = sales.where(lambda return_flag: return_flag == "Yes").with_columns(
        subject=lambda: lit("return_reason"),
        group_label=lambda return_reason: remap_label(return_reason, REASON_GROUPS),
    )
    payments = sales.with_columns(
        subject=lambda: lit("payment"),
        group_label=lambda payment_method: remap_label(
            mart_payment_label(payment_method), PAYMENT_GROUPS
        ),
    )

    def aggregate_by_label(labeled_sales: Sales, count_name: str) -> DataFrame:
        return totals(
            labeled_sales, ["subject", "group_label"], [count_name, "revenue"]
        ).withColumnRenamed(count_name, "item_count")

    group_totals_df = materialize(
        aggregate_by_label(returns, "line_count").union(
            aggregate_by_label(payments, "transaction_count")
        ),
        "slices",
    )
    return with_share(group_totals_df, "subject", "item_count").selectExpr(
        "subject", "group_label", "item_count", "double(revenue) AS amount", "share_pct"
    )
