"""Churn prediction: the probability that a customer makes no purchase in the next six months.

Customer features are snapshotted at three cutoffs, six months apart. Each phase is scored by a logistic
regression trained on the previous snapshot, whose labels are fully observed by the phase's own cutoff.
"""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    lit,
    when,
)

from tillmart.operators.frames import union_all
from tillmart.operators.sales import Sales
from tillmart.session import run_concurrently
from tillmart.sources.workspace import materialize

HORIZON_DAYS = 180

# Offset of each phase's cutoff, in horizons before the latest sale.
PHASES = {"future": 0, "backtest": 1}

# Aggregates over a customer's distinct purchase dates; ``age`` is the number of days from purchase to cutoff.
FEATURES = (
    "log1p(min(age))",
    "sqrt(min(age))",
    "log1p(max(age))",
    "ln(count(age))",
    "log1p(min(age) * count(age) / (max(age) + 30))",
    *(f"log1p(sum(exp(-age / {days})))" for days in (60, 180, 540)),
)


def predict_churn_risk(sales: Sales) -> DataFrame:
    """Predict ``churn_risk`` for customers seen by each phase's cutoff, with actual outcomes for the backtest."""
    snapshots_df = _build_feature_snapshots(sales)

    def score_phase(phase: str) -> DataFrame:
        scoring_df, training_df = (
            snapshots_df.where(col("step") == PHASES[phase] + offset)
            for offset in (0, 1)
        )
        customer_count, churned_count = training_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        risk = lit((churned_count + 1) / (customer_count + 2))
        if 0 < churned_count < customer_count:
            scoring_df = (
                LogisticRegression(regParam=1e-3, tol=1e-4)
                .fit(training_df)
                .transform(scoring_df)
            )
            risk = vector_to_array("probability")[1]
        outcome = when(col("step") > 0, col("label")).alias("is_churned")
        scoring_df = scoring_df.withColumns({"phase": lit(phase), "churn_risk": risk})
        return scoring_df.select(
            "customer_id", "phase", "cutoff_date", outcome, "churn_risk"
        )

    return union_all(
        run_concurrently(
            snapshots_df.sparkSession, (partial(score_phase, phase) for phase in PHASES)
        )
    )


def _build_feature_snapshots(sales: Sales) -> DataFrame:
    purchase_dates_df = sales.occurrences("customer_id", "order_date")
    latest_date = purchase_dates_df.agg(F.max("order_date")).scalar()
    snapshots_df = (
        purchase_dates_df.where("customer_id IS NOT NULL")
        .distinct()
        .withColumn("step", explode(lit(list(range(len(PHASES) + 1)))))
        .withColumn("cutoff_date", date_sub(latest_date, col("step") * HORIZON_DAYS))
        .withColumn("ahead", datediff("order_date", "cutoff_date"))
        .withColumn("age", when(col("ahead") <= 0, -col("ahead")))
        .groupBy("customer_id", "step", "cutoff_date")
        .agg(
            array(*map(expr, FEATURES)).alias("features"),
            (~bool_or(col("ahead").between(1, HORIZON_DAYS)))
            .cast("int")
            .alias("label"),
        )
        .where("features[0] IS NOT NULL")
    )
    return materialize(snapshots_df, "snapshots").withColumn(
        "features", array_to_vector("features")
    )
