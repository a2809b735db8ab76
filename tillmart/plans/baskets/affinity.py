"""Product pairs and families, based on which products co-occur in orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest

from tillmart.operators.components import connected_components
from tillmart.operators.cooccurrence import PAIR_COLUMNS, find_frequent_pairs
from tillmart.operators.sales import Sales
from tillmart.sources.workspace import materialize

MIN_ORDERS_TOGETHER = 3

# To link two products, their shared orders must also be at least this percentage of each product's orders.
MIN_LINK_PCT = 5


def _get_basket_items(sales: Sales) -> DataFrame:
    return materialize(
        sales.occurrences("order_id", "product_id").toDF("basket", "item").distinct(),
        "basket-items",
    )


def find_product_pairs(
    sales: Sales, min_support_count: int = MIN_ORDERS_TOGETHER
) -> DataFrame:
    """Return frequent product pairs. ``lift`` is observed co-occurrence divided by that expected under independence."""
    items_df = _get_basket_items(sales)
    pairs_df = find_frequent_pairs(items_df, min_support_count).withColumn(
        "baskets", items_df.agg(count_distinct("basket")).scalar()
    )
    return pairs_df.selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "together AS orders_together",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        "double(together) * baskets / (double(baskets_a) * baskets_b) AS lift",
    )


def find_product_families(
    sales: Sales,
    min_support_count: int = MIN_ORDERS_TOGETHER,
    min_link_pct: int = MIN_LINK_PCT,
) -> DataFrame:
    """Return every product with the smallest id and size of its family: its connected component of linked products."""
    items_df = _get_basket_items(sales)
    is_link = col("together") * 100 >= greatest("baskets_a", "baskets_b") * min_link_pct
    edges_df = (
        find_frequent_pairs(items_df, min_support_count)
        .where(is_link)
        .select(*PAIR_COLUMNS)
    )
    components_df = materialize(connected_components(edges_df), "linked")
    families_df = materialize(
        components_df.groupBy("component").agg(
            F.min("node").alias("group_id"), count("*").alias("group_size")
        ),
        "families",
    )
    return (
        items_df.select(col("item").alias("node"))
        .distinct()
        .join(components_df.join(families_df, "component"), "node", "left")
        .selectExpr(
            "node AS product_id",
            "coalesce(group_id, node) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
