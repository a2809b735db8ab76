"""Evaluate the churn and promotion targeting models against held-out outcomes."""

import duckdb
import pytest

from tests.support import create_df, line, rows_of
from tillmart.operators.sales import Sales
from tillmart.plans.models.churn import predict_churn_risk
from tillmart.plans.models.queries import (
    customer_churn_model,
    promotion_targeting_model,
)

# Incremental orders from the top-scored offers, comparing treatment and control per offer date and audience.
GAIN_SQL = """
WITH outcomes AS (
    SELECT offer_id, offered_on, audience, is_held_out, count(DISTINCT order_no) AS orders
    FROM (SELECT offer_id FROM scores ORDER BY extra_orders DESC, offer_id LIMIT {rows})
    JOIN '{folder}/promotion_offers.parquet' offers USING (offer_id)
    LEFT JOIN '{folder}/trial_sales.parquet' sales
        ON sales.customer_id = offers.customer_id AND order_date BETWEEN offered_on AND valid_until
    GROUP BY ALL
)
SELECT sum(gain) FROM (
    SELECT count_if(NOT is_held_out) * (avg(orders) FILTER (NOT is_held_out) - avg(orders) FILTER (is_held_out)) AS gain
    FROM outcomes GROUP BY offered_on, audience
)
"""


def test_churn_backtest_meets_auc_and_calibration_thresholds(spark, data_root):
    backtest = (
        customer_churn_model(spark, f"{data_root}/sf0.1")
        .where("phase = 'backtest'")
        .toPandas()
    )
    churned_ranks = backtest.churn_risk.rank()[backtest.is_churned == 1]
    auc = (churned_ranks.mean() - (len(churned_ranks) + 1) / 2) / (
        len(backtest) - len(churned_ranks)
    )
    print(
        f"area {auc:.3f}, mean risk {backtest.churn_risk.mean():.3f}, churned {backtest.is_churned.mean():.3f}"
    )
    assert auc >= 0.81
    assert backtest.churn_risk.mean() == pytest.approx(
        backtest.is_churned.mean(), abs=0.06
    )


def test_churn_model_handles_insufficient_training_history(spark):
    lines = [
        line(order_date="2025-01-01"),
        line(order_date="2025-06-30", customer_id="C2"),
        line(customer_id=None),
    ]
    predictions_df = predict_churn_risk(Sales.from_raw(create_df(spark, lines)))
    assert rows_of(
        predictions_df, "customer_id", "phase", "is_churned", "churn_risk"
    ) == [
        ("C1", "backtest", 1, 1 / 2),
        ("C1", "future", None, 2 / 3),
        ("C2", "future", None, 2 / 3),
    ]


def test_top_quintile_of_offers_captures_most_uplift(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    connection = duckdb.connect()
    scores = promotion_targeting_model(spark, data_dir).toArrow()
    connection.register("scores", scores)
    top_uplift, total_uplift = (
        connection.execute(
            GAIN_SQL.format(rows=len(scores) // n, folder=data_dir)
        ).fetchone()[0]
        for n in (5, 1)
    )
    treated_sql = f"FROM scores JOIN '{data_dir}/promotion_offers.parquet' USING (offer_id) WHERE NOT is_held_out"
    (predicted_uplift,) = connection.execute(
        f"SELECT sum(extra_orders) {treated_sql}"
    ).fetchone()
    print(
        f"top fifth {top_uplift / total_uplift:.3f}, predicted over true gain {predicted_uplift / total_uplift:.3f}"
    )
    assert top_uplift >= 0.6 * total_uplift
    assert predicted_uplift == pytest.approx(total_uplift, rel=0.3)


def test_predicts_zero_uplift_without_prior_trials(spark, data_root):
    scores_df = promotion_targeting_model(
        spark, f"{data_root}/sf0.001", cutoff="2026-01-01"
    )
    assert rows_of(scores_df.select("extra_orders").distinct()) == [(0.0,)]
