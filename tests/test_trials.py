"""Tests for promotion effects measured against a holdout group."""

from datetime import date
from decimal import Decimal

import duckdb
import pytest

from tests.support import rows_of
from tillmart.plans.reports.queries import promotion_trial_effects
from tillmart.plans.reports.trials import estimate_trial_effects
from tillmart.schema import TRIAL_TYPES, to_ddl

FIRST_DAY = date(2026, 3, 1)
LAST_DAY = date(2026, 3, 14)

EXTRA_REVENUE_SQL = """
WITH outcomes AS (
    SELECT offer_id, upper(trim(offers.promotion_code)) AS code, offered_on, audience, NOT is_held_out AS sent,
           coalesce(sum(sales_amount), 0) AS revenue
    FROM '{folder}/promotion_offers.parquet' offers
    LEFT JOIN (SELECT DISTINCT * FROM '{folder}/trial_sales.parquet') sales
        ON sales.customer_id = offers.customer_id AND order_date BETWEEN offered_on AND valid_until
    WHERE offers.customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT code, sum(gain) FROM (
    SELECT code, count_if(sent) * (avg(revenue) FILTER (sent) - avg(revenue) FILTER (NOT sent)) AS gain
    FROM outcomes GROUP BY code, offered_on, audience
) GROUP BY code
"""


def make_sale(sale_id, customer_id, amount, order_date=FIRST_DAY):
    """Build a single-line order with a list price of 100 and a cost of 70."""
    return (
        sale_id,
        sale_id,
        order_date,
        customer_id,
        1,
        Decimal(100),
        Decimal(amount),
        Decimal(amount - 70),
    )


def run_trial_effects(spark, assignments, sales):
    offers = [
        (n, customer_id, code, FIRST_DAY, LAST_DAY, *group)
        for n, (customer_id, code, *group) in enumerate(assignments)
    ]
    tables = {"promotion_offers": offers, "trial_sales": sales}
    return estimate_trial_effects(
        *(
            spark.createDataFrame(rows, to_ddl(TRIAL_TYPES[name]))
            for name, rows in tables.items()
        )
    )


def test_incremental_orders_are_deduplicated_and_limited_to_offer_period(spark):
    assignments = [
        ("A", " spring", None, False),
        ("B", "SPRING", None, False),
        ("C", "SPRING", None, True),
    ]
    assignments += [
        (None, "SPRING", None, True),
        ("D", "SPRING", "Trade", False),
        ("E", "UNTESTED", None, False),
    ]
    sales = [
        *2 * [make_sale(1, "A", 90)],
        make_sale(2, "A", 90, LAST_DAY),
        make_sale(3, "B", 90),
        make_sale(4, "C", 100),
    ]
    sales += [
        make_sale(5, "B", 90, date(2026, 3, 15)),
        make_sale(6, None, 100),
        make_sale(7, "D", 100),
    ]
    effects = {
        row.promotion_code: row
        for row in run_trial_effects(spark, assignments, sales).collect()
    }
    assert effects["SPRING"][1:7] == (3, 2, 1, 70, 0, 30)
    assert effects["SPRING"].orders_high == round(1 + 1.96 * 3**0.5, 2)
    assert effects["SPRING"].return_on_discount == 2.333
    assert effects["UNTESTED"][1:4] == (1, 0, None)


def test_audience_differences_in_spend_and_holdout_rate_do_not_bias_effect(spark):
    holdouts = {"Trade": [False, False, False, True], "Club": [False, True, True, True]}
    assignments = [
        (f"{audience}{n}", "X", audience, flag)
        for audience in holdouts
        for n, flag in enumerate(holdouts[audience])
    ]
    effects_df = run_trial_effects(
        spark, assignments, [make_sale(n, f"Trade{n}", 100) for n in range(4)]
    )
    assert rows_of(
        effects_df, "incremental_orders", "incremental_revenue", "return_on_discount"
    ) == [(0, 0, None)]


def test_empty_offers_return_no_rows(spark):
    assert run_trial_effects(spark, [], [make_sale(1, "A", 100)]).isEmpty()


def test_sample_effects_match_reference_sql(spark, sample_dir):
    expected = dict(duckdb.sql(EXTRA_REVENUE_SQL.format(folder=sample_dir)).fetchall())
    effects_df = promotion_trial_effects(spark, sample_dir)
    assert dict(
        rows_of(effects_df, "promotion_code", "incremental_revenue")
    ) == pytest.approx(expected, abs=0.01)
