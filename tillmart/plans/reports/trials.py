"""Causal effects of promotions, estimated from trials with a randomized holdout (control) group.

Randomization is stratified by month and audience, with varying holdout rates. Treatment and control customers are
therefore compared only within a stratum, and the differences in means are summed, weighted by treatment group size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    expr,
    inline,
    sqrt,
    struct,
    trim,
    try_divide,
    upper,
    var_samp,
    when,
    zeroifnull,
)

from tillmart.operators.hot_keys import salted_lookup
from tillmart.plans.reports.promotions import CONFIDENCE_Z_SCORE
from tillmart.sources.workspace import materialize

RANDOMIZATION_KEYS = ("promotion_code", "offered_on", "audience")
AMOUNT_EXPRS = {
    "revenue": "sales_amount",
    "profit": "profit",
    "discount": "quantity * unit_price - sales_amount",
}
OUTCOMES = ("orders", *AMOUNT_EXPRS)


def estimate_trial_effects(
    offers_df: DataFrame, trial_sales_df: DataFrame
) -> DataFrame:
    """Estimate each code's incremental orders, revenue and profit (with 95% confidence intervals) and discounts.

    All purchases during the offer period count, whether or not they use the code (intention to treat), so the effect
    includes both extra orders and larger baskets. Offers with a null customer are excluded. Strata with an empty
    treatment or control arm count in ``offered_count`` only; the effects cover the ``compared_count`` offers in the
    remaining strata, and are null if there are none. ``return_on_discount`` is incremental revenue per unit of
    incremental discount.
    """
    is_treatment = ~col("is_held_out")
    is_control = col("is_held_out")

    def summarize_arm(is_in_arm: Column) -> Column:
        def compute_moments(outcome: str) -> Column:
            value = when(is_in_arm, col(outcome))
            return struct(
                avg(value).alias("mean"), var_samp(value).alias("variance")
            ).alias(outcome)

        return struct(
            count_if(is_in_arm).alias("size"), *map(compute_moments, OUTCOMES)
        )

    def estimate_effect(outcome: str) -> Column:
        return expr(f"sum(sent.size * (sent.{outcome}.mean - held.{outcome}.mean))")

    def compute_confidence_interval(outcome: str) -> list[Column]:
        # Sample variance is undefined for an arm with one customer, so fall back to the other arm's variance.
        treatment_var = col(f"sent.{outcome}.variance")
        control_var = col(f"held.{outcome}.variance")
        size_ratio = try_divide("sent.size", "held.size")
        variance = F.sum(
            col("sent.size")
            * (
                coalesce(treatment_var, control_var)
                + size_ratio * coalesce(control_var, treatment_var)
            )
        )
        margin_of_error = CONFIDENCE_Z_SCORE * sqrt(variance)
        bounds = {
            f"{outcome}_low": estimate_effect(outcome) - margin_of_error,
            f"{outcome}_high": estimate_effect(outcome) + margin_of_error,
        }
        return [F.round(bound, 2).alias(name) for name, bound in bounds.items()]

    strata_df = (
        compute_offer_outcomes(offers_df, trial_sales_df)
        .groupBy(*RANDOMIZATION_KEYS)
        .agg(
            summarize_arm(is_treatment).alias("sent"),
            summarize_arm(is_control).alias("held"),
        )
    )
    incremental_discount = F.round(estimate_effect("discount"), 2)
    return strata_df.groupBy("promotion_code").agg(
        F.sum("sent.size").alias("offered_count"),
        expr("sum(if(held.size > 0, sent.size, 0)) AS compared_count"),
        *(
            F.round(estimate_effect(outcome), 2).alias(f"incremental_{outcome}")
            for outcome in OUTCOMES
        ),
        *(
            bound
            for outcome in ("orders", "revenue", "profit")
            for bound in compute_confidence_interval(outcome)
        ),
        F.round(
            when(
                incremental_discount > 0,
                estimate_effect("revenue") / incremental_discount,
            ),
            3,
        ).alias("return_on_discount"),
    )


def compute_offer_outcomes(
    offers_df: DataFrame, trial_sales_df: DataFrame
) -> DataFrame:
    """Return each offer that has a customer id, with ``OUTCOMES`` from the deduplicated sales in its validity period."""
    offers_df = offers_df.where("customer_id IS NOT NULL").withColumn(
        "promotion_code", upper(trim("promotion_code"))
    )
    # A customer has at most one offer per month, but sales are heavily skewed toward the walk-in (counter) account.
    offer_periods = collect_set(struct("offered_on", "valid_until")).alias("periods")
    customer_periods_df = materialize(
        offers_df.groupBy("customer_id").agg(offer_periods), "listed"
    )
    offer_keys = ["customer_id", "offered_on", "valid_until"]
    purchases_df = (
        salted_lookup(trial_sales_df, col("customer_id"), customer_periods_df, "listed")
        .select("*", inline("listed.periods"))
        .where("order_date BETWEEN offered_on AND valid_until")
        .selectExpr(
            *offer_keys,
            "sale_id",
            "order_no",
            *(f"{sql_expr} AS {name}" for name, sql_expr in AMOUNT_EXPRS.items()),
        )
        .distinct()
        .groupBy(offer_keys)
        .agg(
            count_distinct("order_no").alias("orders"),
            *(F.sum(name).alias(name) for name in AMOUNT_EXPRS),
        )
    )
    outcome_exprs = {name: zeroifnull(col(name).cast("double")) for name in OUTCOMES}
    return offers_df.join(purchases_df, offer_keys, "left").withColumns(outcome_exprs)
