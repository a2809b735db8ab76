"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the minimum of itself and its neighbours under a new pseudo-random
ordering. Each iteration removes a constant fraction of the nodes, so even a long chain needs only O(log n)
iterations, each on a smaller graph. No task ever holds an adjacency list or a whole component in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from tillmart.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, identified by one of its member nodes."""
    edges = materialize(edges.toDF("a", "b"), "edges")
    merge_history = []
    while not merge_history or not edges.isEmpty():
        merge_targets = materialize(
            _find_merge_targets(edges, seed=len(merge_history)), "merges"
        )
        merge_history.append(merge_targets)
        edges = materialize(_contract_edges(edges, merge_targets), "edges")

    labels = merge_history.pop()
    for merge_targets in reversed(merge_history):
        labels = merge_targets.join(
            labels.toDF("component", "later"), "component", "left"
        ).select("node", coalesce("later", "component").alias("component"))
    return labels


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        struct(xxhash64(lit(seed), column).alias("order"), col(column).alias("id"))
        for column in ("a", "b")
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("first")
        )
        .groupBy("node")
        .agg(F.min("first")["id"].alias("component"))
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    return (
        edges.join(merge_targets.toDF("a", "new_a"), "a")
        .join(merge_targets.toDF("b", "new_b"), "b")
        .where("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
