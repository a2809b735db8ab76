"""Predict return risk and ratings for sales lines with Spark ML.

All features are categorical or binned, so the training data is aggregated into weighted cells, one per feature
combination. The lines are scanned once, and the optimizer then iterates over the cells with no loss of information.
Features are hashed into a fixed-size vector, so null and unseen categories need no fitted vocabulary.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lit, when, zeroifnull

from tillmart.functions.features import LINE_FEATURES
from tillmart.functions.numbers import clip, known
from tillmart.functions.rules import Rule, derive_columns, get_source_columns
from tillmart.operators.cleaning import standardize_label_columns
from tillmart.operators.dedupe import distinct_rows
from tillmart.operators.measures import sum_by_keys
from tillmart.sources.workspace import materialize

TRAINING_CUTOFF = date(2025, 1, 1)
NUM_HASHED_FEATURES = 2**14
TOLERANCE = 1e-5

LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0

# Shrinkage prior: a product's rating effect gets half weight when it has this many ratings.
PRODUCT_PRIOR_RATINGS = 10

RISK_FACTORS = ("product_category", "sales_channel", "delivery_band", "discount_band")
RATING_FACTORS = ("product_category", "sales_channel", "delivery_band", "is_returned")

MODEL_COLUMNS: dict[str, Rule] = {
    "delivery_band": lambda delivery_days: clip(delivery_days, 0, 10),
    "discount_band": lambda discount_percentage: floor(
        clip(known(discount_percentage), 0, 40) / 10
    ),
    "is_returned": LINE_FEATURES["is_returned"],
    "rating": lambda customer_rating: when(
        customer_rating.between(LOWEST_RATING, HIGHEST_RATING), customer_rating
    ),
}


def _lines(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated lines without imputation, since a global median would leak future data into training."""
    return standardize_label_columns(
        distinct_rows(raw_df, get_source_columns(columns, MODEL_COLUMNS))
    ).select(derive_columns(columns, MODEL_COLUMNS))


def _with_features(df: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    names = list(feature_columns)
    hasher = FeatureHasher(
        inputCols=names,
        categoricalCols=names,
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    return hasher.transform(df)


def _materialize_training_cells(cells_df: DataFrame) -> DataFrame:
    """Sort the cells within partitions and materialize them, so the model does not depend on input row order."""
    return materialize(
        cells_df.sortWithinPartitions(cells_df.columns), "training-cells"
    )


def _get_fit_params(line_count: int) -> dict:
    """Return estimator params. The L2 penalty has the weight of one line, so it mainly shrinks rare categories."""
    return {
        "weightCol": "count",
        "regParam": 1 / line_count,
        "standardization": False,
        "tol": TOLERANCE,
    }


def predict_return_risk(
    raw_df: DataFrame, training_cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict return ``risk`` for lines on or after ``training_cutoff`` by logistic regression on earlier lines.

    Uses only features available at delivery time. If there is no training data, every risk is 0.
    """
    is_training = col("order_date") < training_cutoff
    training_df = _lines(raw_df, "order_date", "is_returned", *RISK_FACTORS).where(
        is_training
    )
    cells_df = _materialize_training_cells(
        training_df.groupBy("is_returned", *RISK_FACTORS).count()
    )
    (line_count,) = cells_df.agg(F.sum("count")).first()

    scoring_df = _lines(
        raw_df, "transaction_id", "order_date", "is_returned", *RISK_FACTORS
    ).where(~is_training)
    if not line_count:
        return scoring_df.select(
            "transaction_id", "is_returned", lit(0.0).alias("risk")
        )
    estimator = LogisticRegression(
        labelCol="is_returned", family="binomial", **_get_fit_params(line_count)
    )
    model = estimator.fit(_with_features(cells_df, RISK_FACTORS))
    risk = vector_to_array(col("probability"))[1].alias("risk")
    return model.transform(_with_features(scoring_df, RISK_FACTORS)).select(
        "transaction_id", "is_returned", risk
    )


def predict_ratings(
    raw_df: DataFrame, training_cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict ratings for unrated lines and for a holdout set of rated lines on or after ``training_cutoff``.

    Each prediction is a linear regression estimate plus the product's mean residual, shrunk toward zero.
    If there is no training data, it defaults to the midpoint of the rating scale.
    """
    rating = col("rating")
    is_training = rating.isNotNull() & (col("order_date") < training_cutoff)
    columns = ("order_date", "rating", "product_id", *RATING_FACTORS)
    training_df = _lines(raw_df, *columns).where(is_training)
    product_ratings_df = materialize(
        training_df.groupBy("product_id", *RATING_FACTORS).agg(
            count("*").alias("count"), F.sum(rating).alias("total")
        ),
        "product-ratings",
    )
    (line_count,) = product_ratings_df.agg(F.sum("count")).first()

    scoring_df = _lines(raw_df, "transaction_id", *columns).where(~is_training)
    if line_count:
        scoring_df = _fit_and_predict_ratings(
            scoring_df, product_ratings_df, line_count
        )
    else:
        scoring_df = scoring_df.withColumn(
            "prediction", lit((LOWEST_RATING + HIGHEST_RATING) / 2)
        )
    return scoring_df.select(
        "transaction_id",
        when(rating.isNull(), "unrated").otherwise("holdout").alias("line_role"),
        rating.alias("actual_rating"),
        F.round(clip(col("prediction"), LOWEST_RATING, HIGHEST_RATING), 4).alias(
            "predicted_rating"
        ),
    )


def _fit_and_predict_ratings(
    scoring_df: DataFrame, product_ratings_df: DataFrame, line_count: int
) -> DataFrame:
    cells_df = sum_by_keys(
        product_ratings_df, RATING_FACTORS, ["count", "total"]
    ).withColumn("label", expr("total / count"))
    model = LinearRegression(**_get_fit_params(line_count)).fit(
        _with_features(_materialize_training_cells(cells_df), RATING_FACTORS)
    )
    product_bias = expr(
        f"sum(total - count * prediction) / (sum(count) + {PRODUCT_PRIOR_RATINGS}) AS deviation"
    )
    product_bias_df = (
        model.transform(_with_features(product_ratings_df, RATING_FACTORS))
        .groupBy("product_id")
        .agg(product_bias)
    )
    with_bias_df = scoring_df.join(
        materialize(product_bias_df, "product-deviations"), "product_id", "left"
    )
    predictions_df = model.transform(_with_features(with_bias_df, RATING_FACTORS))
    return predictions_df.withColumn(
        "prediction", col("prediction") + zeroifnull("deviation")
    )
