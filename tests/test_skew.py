"""Tests that operators return complete results and balance load on data skewed to one key or a narrow range."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from tests.support import rows_of, settings
from tillmart.operators.hot_keys import salted_lookup
from tillmart.operators.quantiles import compute_percentiles

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.parametrize("hot_key", [7, None, -1], ids=["known", "null", "unknown"])
def test_salted_lookup_spreads_identical_hot_key_rows_across_partitions(spark, hot_key):
    join_key = when(col("id") % 10 > 0, lit(hot_key)).otherwise(col("id"))
    skewed_df = spark.range(6400, numPartitions=32).select(join_key.alias("key"))
    lookup_df = spark.range(3200).select("id", (2 * col("id")).alias("double"))
    with settings(spark, NO_BROADCAST_NO_AQE_CONF):
        result = salted_lookup(skewed_df, col("key"), lookup_df, "found", hot_rows=100)
        result = result.select(
            "key", "found.double", spark_partition_id().alias("task")
        ).collect()
    assert len(result) == 6400
    assert all(
        row.double == (2 * row.key if row.key in range(3200) else None)
        for row in result
    )
    assert np.bincount([row.task for row in result]).max() < 6400 / 3


@pytest.mark.parametrize("hot_rows", [1, 100])
def test_salted_lookup_preserves_other_columns(spark, hot_rows):
    columns = ["key", "salts", "count", "a.b", "_0"]
    df = spark.range(4).select(
        expr("id div 3 AS id"),
        *(lit("mine").alias(name) for name in [*columns, "found"])
    )
    result = salted_lookup(
        df,
        col("id"),
        spark.range(1).selectExpr("id", "'hit' AS key"),
        "found",
        hot_rows,
    )
    assert result.columns == df.columns
    assert rows_of(result, "id", "key", "found.key") == [
        *3 * [(0, "mine", "hit")],
        (1, "mine", None),
    ]


def test_percentiles_of_closely_spaced_and_extreme_doubles(spark):
    ulp_offsets = np.random.default_rng(0).integers(0, 10**8, 1000)
    columns = {
        "packed": 4 + ulp_offsets * np.spacing(4.0),
        "tiny": (ulp_offsets - 5 * 10**7) * 5e-324,
        "extreme": np.resize(
            [-np.inf, -1e308, -1.0, -5e-324, 0.0, 5e-324, 1.0, 1e308, np.inf, np.inf],
            1000,
        ),
    }
    percentiles = range(5, 100, 10)
    actual = compute_percentiles(
        spark.createDataFrame(pa.table(columns)), list(columns), percentiles
    ).collect()
    expected = {
        name: tuple(np.sort(values)[[10 * p - 1 for p in percentiles]])
        for name, values in columns.items()
    }
    assert {row[0]: row[1:] for row in actual} == expected
