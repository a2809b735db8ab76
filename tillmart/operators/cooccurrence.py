"""Exact co-occurrence counts for item pairs that meet a minimum support, regardless of basket size.

A huge basket, such as an order ID that a till reused for every sale, contains quadratically many pairs, almost
none of them frequent. Prefix filtering avoids enumerating them. If a pair shares ``m`` baskets, the smallest of
those is not among the ``m - 1`` largest of either item. Each item's ``m - 1`` largest baskets can therefore be
excluded from candidate generation and checked per candidate afterwards.
This is the prefix filter of Chaudhuri, Ganti and Kaushik (ICDE 2006), with baskets ordered by size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tillmart.sources.workspace import materialize

# Baskets with more items are "large": they can be prefix-filtered, and are split into chunks of about this size.
CHUNK_ITEMS = 256

PAIR_COLUMNS = ("item_a", "item_b")


def find_frequent_pairs(
    items: DataFrame, min_support: int, chunk_size: int = CHUNK_ITEMS
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that share at least ``min_support`` baskets.

    ``together`` counts the shared baskets; ``baskets_a`` and ``baskets_b`` count each item's baskets.
    ``items`` has one row per distinct ``basket`` and ``item``. It is read several times and should be materialized.
    """
    support = materialize(
        items.groupBy("item").count().where(col("count") >= min_support), "support"
    )
    frequent_items = items.join(support, "item", "left_semi")
    large_baskets = _find_large_baskets(frequent_items, chunk_size)
    if large_baskets.isEmpty():
        baskets = frequent_items.groupBy("basket").agg(
            collect_list("item").alias("items")
        )
        pairs = _count_pairs(baskets.selectExpr("items AS items_a", "items AS items_b"))
    else:
        pairs = _count_with_large_baskets(
            frequent_items, large_baskets, min_support, chunk_size
        )
    return (
        pairs.where(col("together") >= min_support)
        .join(support.toDF("item_a", "baskets_a"), "item_a")
        .join(support.toDF("item_b", "baskets_b"), "item_b")
        .select(*PAIR_COLUMNS, "together", "baskets_a", "baskets_b")
    )


def _find_large_baskets(items: DataFrame, chunk_size: int) -> DataFrame:
    basket_sizes = items.groupBy("basket").agg(count("*").alias("size"))
    return materialize(basket_sizes.where(col("size") > chunk_size), "large-baskets")


def _count_pairs(chunk_pairs: DataFrame) -> DataFrame:
    """Count the pairs ``item_a`` < ``item_b`` in the cross product of the arrays ``items_a`` and ``items_b``."""
    return (
        chunk_pairs.select(explode("items_a").alias("item_a"), "items_b")
        .select("item_a", explode("items_b").alias("item_b"))
        .where("item_a < item_b")
        .groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("together"))
    )


def _build_chunk_pairs(items: DataFrame, chunk_size: int) -> DataFrame:
    """Split each basket into pairs of bounded-size chunks, distributed across tasks. A small basket yields one pair."""
    chunk_count = coalesce(ceil(col("size") / chunk_size), lit(1))
    chunks = (
        items.join(_find_large_baskets(items, chunk_size), "basket", "left")
        .groupBy(
            "basket",
            chunk_count.alias("chunks"),
            pmod(xxhash64("item"), chunk_count).alias("own"),
        )
        .agg(collect_list("item").alias("items"))
        .select(
            "basket",
            "own",
            explode(sequence(lit(0), col("chunks") - 1)).alias("partner"),
            "items",
        )
    )
    left = chunks.toDF("basket", "chunk_a", "chunk_b", "items_a")
    right = chunks.toDF("basket", "chunk_b", "chunk_a", "items_b")
    return left.join(right, ["basket", "chunk_a", "chunk_b"])


def _count_with_large_baskets(
    items: DataFrame, large_baskets: DataFrame, min_support: int, chunk_size: int
) -> DataFrame:
    large_basket_items = materialize(
        items.join(large_baskets, "basket"), "large-basket-items"
    )
    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    largest_per_item = large_basket_items.withColumn(
        "rank", row_number().over(size_window)
    ).where(col("rank") < min_support)
    excluded_items = materialize(largest_per_item.select("basket", "item"), "set-aside")

    prefix_items = items.join(excluded_items, ["basket", "item"], "left_anti")
    candidates = materialize(
        _count_pairs(_build_chunk_pairs(prefix_items, chunk_size)), "candidates"
    )

    def find_excluded_matches(item_col: str, other_item_col: str) -> DataFrame:
        return (
            candidates.join(
                excluded_items.withColumnRenamed("item", item_col), item_col
            )
            .join(
                large_basket_items.withColumnRenamed("item", other_item_col),
                ["basket", other_item_col],
                "left_semi",
            )
            .select(*PAIR_COLUMNS, "basket")
        )

    excluded_matches = (
        find_excluded_matches("item_a", "item_b")
        .union(find_excluded_matches("item_b", "item_a"))
        .distinct()
    )
    return (
        candidates.union(excluded_matches.select(*PAIR_COLUMNS, lit(1)))
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("together").alias("together"))
    )
