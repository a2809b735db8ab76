"""Tests for model accuracy on holdout data, data leakage and edge-case inputs."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.support import assert_same_rows, create_df, line, rows_of, run_sql
from tillmart.definitions import load_sql_definition
from tillmart.operators.sales import Sales
from tillmart.plans.models import queries
from tillmart.plans.models.clusters import cluster_customers
from tillmart.plans.models.discounts import regress_margin_on_discount
from tillmart.plans.models.forecast import forecast_revenue
from tillmart.plans.models.line_models import (
    TRAINING_CUTOFF,
    predict_ratings,
    predict_return_risk,
)
from tillmart.plans.reports.promotions import incremental_revenue
from tillmart.plans.reports.queries import promotion_incremental_revenue
from tillmart.sources.tables import read_lines

MODELS = [
    queries.customer_clusters,
    queries.return_risk_model,
    queries.rating_fill_model,
    queries.revenue_forecast,
]
IS_TRAINING_RATING = "customer_rating BETWEEN 1 AND 5 AND order_date < '2025-01-01'"


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def query_distinct_lines(data_dir, select, where="true"):
    return run_sql(
        data_dir,
        f"SELECT {select} FROM (SELECT DISTINCT * FROM transaction_lines) WHERE {where}",
    )[1]


def override_from_date(df, start_date, **overrides):
    in_range = col("order_date") >= start_date
    return df.withColumns(
        {
            name: when(in_range, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


@pytest.mark.parametrize("query", [*MODELS, promotion_incremental_revenue])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_clusters_are_compact_and_cover_all_customers(spark, data_dir):
    result = queries.customer_clusters(spark, data_dir)
    columns = "customer_id, recency_days, orders_count, revenue"
    _, expected = run_sql(
        data_dir, f"SELECT {columns} FROM ({load_sql_definition('customer_value')})"
    )
    assert_same_rows(result.drop("cluster_id").collect(), expected)

    customers = result.toPandas()
    features = np.column_stack(
        [
            customers.recency_days,
            np.log1p(customers.orders_count),
            np.log1p(customers.revenue.clip(lower=0)),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers.cluster_id) == set(range(5))
    centroids = np.array(
        [features[customers.cluster_id == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    nearest_centroid_rate = (distances.argmin(axis=1) == customers.cluster_id).mean()
    unexplained_variance = (
        distances[np.arange(len(features)), customers.cluster_id].sum()
        / (features**2).sum()
    )
    print(
        f"nearest is own {nearest_centroid_rate:.3f}, unexplained variance {unexplained_variance:.3f}"
    )
    assert nearest_centroid_rate >= 0.95
    assert unexplained_variance <= 0.35


def test_identical_customers_share_a_cluster(spark):
    raw_df = create_df(
        spark, [line(customer_id=f"C{n}", sales_amount="-5") for n in range(3)]
    )
    assert (
        rows_of(cluster_customers(Sales.from_raw(raw_df)), "cluster_id") == [(0,)] * 3
    )


def test_extreme_outlier_leaves_no_empty_clusters(spark):
    amounts = [f"1000.{cents:02d}" for cents in range(100)] + ["9000000"]
    raw_df = create_df(
        spark,
        [
            line(customer_id=f"C{n}", sales_amount=amount)
            for n, amount in enumerate(amounts)
        ],
    )
    assert {
        row.cluster_id for row in cluster_customers(Sales.from_raw(raw_df)).collect()
    } == set(range(5))


def test_return_risk_meets_auc_and_calibration_thresholds_on_holdout(spark, data_dir):
    scored = queries.return_risk_model(spark, data_dir).toPandas()
    returned = scored.is_returned == 1
    auc = (scored.risk.rank()[returned].mean() - (returned.sum() + 1) / 2) / (
        ~returned
    ).sum()
    print(
        f"area under the curve {auc:.3f}, mean risk {scored.risk.mean():.4f} for {returned.mean():.4f}"
    )
    assert auc >= 0.68
    assert abs(scored.risk.mean() - returned.mean()) <= 0.02


def test_return_risk_scores_all_edge_case_holdout_lines(spark, odd_dir):
    scored = queries.return_risk_model(spark, odd_dir).collect()
    outcome_columns = "transaction_id, coalesce(return_flag = 'Yes', false)::INT"
    expected = query_distinct_lines(
        odd_dir, outcome_columns, "order_date >= '2025-01-01'"
    )
    assert_same_rows([row[:2] for row in scored], expected)
    assert all(0 <= row.risk <= 1 for row in scored)


def test_return_risk_has_no_target_leakage(spark, sample_dir):
    raw_df = read_lines(spark, sample_dir)
    outcome = {
        "return_flag": "Yes",
        "return_reason": "Damaged",
        "order_status": "Refunded",
        "customer_rating": 1.0,
    }
    all_returned_df = override_from_date(raw_df, TRAINING_CUTOFF, **outcome)
    risks = (
        predict_return_risk(df).drop("is_returned").distinct()
        for df in (raw_df, all_returned_df)
    )
    assert_same_rows(*map(rows_of, risks))


@pytest.mark.parametrize(
    ("history", "risk"), [([], 0.0), (["No", "No"], 0.0), (["Yes"], 1.0)]
)
def test_return_risk_with_empty_or_single_class_training_set(spark, history, risk):
    train = [
        line(transaction_id=f"H{n}", order_date="2024-01-01", return_flag=flag)
        for n, flag in enumerate(history)
    ]
    assert rows_of(
        predict_return_risk(
            create_df(spark, [*train, line(product_category="Unseen")])
        ),
        "risk",
    ) == [(risk,)]


def test_predicted_ratings_beat_median_baseline(spark, data_dir):
    holdout = (
        queries.rating_fill_model(spark, data_dir)
        .where("line_role = 'holdout'")
        .toPandas()
    )
    [(median,)] = query_distinct_lines(
        data_dir, "median(customer_rating)", IS_TRAINING_RATING
    )
    model_rmse, baseline_rmse = (
        np.sqrt(((holdout.actual_rating - predicted) ** 2).mean())
        for predicted in (holdout.predicted_rating, median)
    )
    print(f"error {model_rmse:.3f} against the median's {baseline_rmse:.3f}")
    assert model_rmse <= 0.9 * baseline_rmse


def test_predicts_ratings_for_all_edge_case_lines_outside_training_set(spark, odd_dir):
    predictions = queries.rating_fill_model(spark, odd_dir).collect()
    is_rated = "coalesce(customer_rating BETWEEN 1 AND 5 AND NOT isnan(customer_rating), false)"
    expected = query_distinct_lines(
        odd_dir,
        f"transaction_id, if({is_rated}, 'holdout', 'unrated'), if({is_rated}, customer_rating, NULL)",
        f"NOT ({is_rated} AND order_date < '2025-01-01')",
    )
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(1 <= row.predicted_rating <= 5 for row in predictions)


def test_predicted_ratings_have_no_target_leakage(spark, sample_dir):
    raw_df = read_lines(spark, sample_dir)
    results = (
        predict_ratings(df)
        for df in (
            raw_df,
            override_from_date(raw_df, TRAINING_CUTOFF, customer_rating=1.0),
        )
    )
    assert_same_rows(
        *(
            rows_of(result.select("transaction_id", "predicted_rating").distinct())
            for result in results
        )
    )


@pytest.mark.parametrize(
    ("history", "prediction"), [([], 3.0), ([5.0], 5.0), ([2.0, 2.0, 10.0], 2.0)]
)
def test_predicted_ratings_with_empty_or_constant_training_set(
    spark, history, prediction
):
    train = [
        line(transaction_id=f"H{n}", order_date="2024-01-01", customer_rating=r)
        for n, r in enumerate(history)
    ]
    predictions_df = predict_ratings(
        create_df(spark, [*train, line(customer_rating=None)])
    )
    assert set(rows_of(predictions_df, "predicted_rating")) == {(prediction,)}


def test_forecast_beats_prior_year_mean_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    backtest = (
        queries.revenue_forecast(spark, data_dir).where("phase = 'backtest'").collect()
    )
    _, means = run_sql(
        data_dir,
        f"""SELECT product_category, sum(sales_amount)::DOUBLE / 12 FROM ({load_sql_definition("report_lines")})
        WHERE order_date BETWEEN '2024-07-01' AND '2025-06-30' GROUP BY ALL""",
    )
    model_error = sum(
        abs(row.actual_revenue - row.forecast_revenue) for row in backtest
    )
    baseline_error = sum(
        abs(row.actual_revenue - dict(means)[row.product_category]) for row in backtest
    )
    print(f"error {model_error / baseline_error:.3f} of the mean's")
    assert model_error <= 0.9 * baseline_error


def test_forecast_extrapolates_seasonality_and_trend(spark):
    def make_sale(year, month):
        return line(
            order_date=date(year, month, 1),
            sales_amount=month * {2023: 400, 2024: 600, 2025: 900}[year],
        )

    raw_df = create_df(
        spark,
        [
            make_sale(year, month)
            for year in (2023, 2024, 2025)
            for month in range(1, 13)
        ],
    )
    future_df = forecast_revenue(Sales.from_raw(raw_df)).where("phase = 'future'")
    expected = [(f"2026-{month:02d}", None, month * 1350.0) for month in range(1, 7)]
    assert (
        rows_of(future_df, "year_month", "actual_revenue", "forecast_revenue")
        == expected
    )


def test_forecast_on_edge_cases_is_complete_and_has_no_backtest_leakage(spark, odd_dir):
    raw_df = read_lines(spark, odd_dir)
    forecast = forecast_revenue(Sales.from_raw(raw_df)).collect()
    _, actuals = run_sql(
        odd_dir,
        f"""SELECT (product_category, strftime(order_date, '%Y-%m')), coalesce(sum(sales_amount), 0)::DOUBLE
        FROM ({load_sql_definition("report_lines")}) WHERE product_category IS NOT NULL GROUP BY ALL""",
    )
    assert len(forecast) == 12 * len({category for (category, _), _ in actuals})
    assert all(0 <= row.forecast_revenue < float("inf") for row in forecast)
    backtest = [row for row in forecast if row.phase == "backtest"]
    assert all(row.actual_revenue == dict(actuals).get(row[:2], 0) for row in backtest)

    altered_df = forecast_revenue(
        Sales.from_raw(override_from_date(raw_df, date(2025, 7, 1), sales_amount=7))
    )
    result = altered_df.where("phase = 'backtest'").select(
        "product_category", "year_month", "forecast_revenue"
    )
    assert_same_rows(
        result.collect(), [(*row[:2], row.forecast_revenue) for row in backtest]
    )


def test_forecast_from_a_single_month_is_flat(spark):
    forecast = forecast_revenue(Sales.from_raw(create_df(spark, [line()])))
    assert set(rows_of(forecast, "phase", "forecast_revenue")) == {
        ("backtest", 0.0),
        ("future", 10.0),
    }


def test_margin_regression_handles_zero_variance(spark):
    def make_sale(category, discount, profit, sales_amount="10"):
        return line(
            product_category=category,
            discount_percentage=discount,
            profit=profit,
            sales_amount=sales_amount,
        )

    lines = [
        *(make_sale("Falling", 0.0, "4"), make_sale("Falling", 10.0, "2")),
        *(make_sale("Fixed Discount", 5.0, "1"), make_sale("Fixed Discount", 5.0, "2")),
        *(
            make_sale("Fixed Margin", 0.0, "0.10", "0.30"),
            make_sale("Fixed Margin", 10.0, "0.70", "2.10"),
        ),
    ]
    expected = [
        ("Falling", 2, 40.0, -2.0, 1.0, 20.0),
        ("Fixed Discount", 2, None, None, None, None),
        ("Fixed Margin", 2, 100 / 3, 0.0, None, None),
    ]
    assert_same_rows(
        regress_margin_on_discount(Sales.from_raw(create_df(spark, lines))).collect(),
        expected,
        tolerance=1e-12,
    )


def test_promotion_effect_controls_for_seasonality(spark):
    def make_orders(day, code, amounts, list_price):
        common = {"order_date": day, "promotion_code": code, "unit_price": list_price}
        return [
            line(order_id=f"{day}{code}{n}", sales_amount=amount, **common)
            for n, amount in enumerate(amounts)
        ]

    # The promotion runs in December, when all order values are higher, and adds 10 per order for a discount of 20.
    lines = [
        *make_orders("2025-02-01", None, [9, 11, 10, 10], 10),
        *make_orders("2025-12-01", None, [99, 101], 100),
        *make_orders("2025-12-01", "frost ", [110, 110, 110], 130),
        *make_orders("2025-06-01", "FROST", [500], 600),
    ]
    [effect] = incremental_revenue(
        Sales.from_raw(create_df(spark, lines + lines[:3]))
    ).collect()
    assert effect[:7] == ("FROST", 4, 830.0, 3, 60.0, 300.0, 30.0)
    assert (
        effect.incremental_low,
        effect.incremental_high,
        effect.return_on_discount,
    ) == (24.12, 35.88, 0.5)
