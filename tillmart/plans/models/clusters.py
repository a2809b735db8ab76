"""Behavioral customer segmentation with k-means.

The model is fitted on distinct feature vectors weighted by customer count, then assigns each customer a cluster.
"""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, lit

from tillmart.operators.sales import Sales
from tillmart.plans.customers.value import compute_lifetime_metrics
from tillmart.session import run_concurrently
from tillmart.sources.workspace import materialize

NUM_CLUSTERS = 5

# A single initialization can converge to a poor local optimum.
NUM_INITIALIZATIONS = 3

# Order count and spend are heavy-tailed, so they are log-transformed.
FEATURE_EXPRS = {
    "recency": "double(recency_days)",
    "frequency": "log1p(orders_count)",
    "spend": "log1p(greatest(revenue, 0))",
}


def cluster_customers(sales: Sales, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Return each customer's recency, order count, revenue and ``cluster_id``, clustering on standardized features."""
    output_columns = ["customer_id", "recency_days", "orders_count", "revenue"]
    customers_df = compute_lifetime_metrics(sales).selectExpr(
        *output_columns,
        *(f"{expr} AS {feature}" for feature, expr in FEATURE_EXPRS.items()),
    )
    feature_stats = customers_df.selectExpr(
        *(
            f"array(avg({feature}), if(min({feature}) < max({feature}), stddev_pop({feature}), 0))"
            for feature in FEATURE_EXPRS
        )
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return customers_df.select(*output_columns, lit(0).alias("cluster_id"))

    scaled_df = customers_df.withColumns(
        {
            feature: (col(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in zip(FEATURE_EXPRS, feature_stats)
        }
    )
    weighted_df = scaled_df.groupBy(*FEATURE_EXPRS).agg(count("*").alias("weight"))
    weighted_df = materialize(
        weighted_df.sortWithinPartitions(*FEATURE_EXPRS), "points"
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        # The default k-means|| initialization favors outliers and would waste a cluster on the counter-sales account.
        estimator = KMeans(
            k=num_clusters,
            initMode="random",
            seed=seed,
            maxIter=50,
            tol=0.01,
            weightCol="weight",
        )
        return estimator.setPredictionCol("cluster_id").fit(_with_features(weighted_df))

    models = run_concurrently(
        scaled_df.sparkSession,
        (partial(fit_kmeans, seed) for seed in range(NUM_INITIALIZATIONS)),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(_with_features(scaled_df)).select(
        *output_columns, "cluster_id"
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*FEATURE_EXPRS)))
