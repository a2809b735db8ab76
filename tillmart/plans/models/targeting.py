"""Uplift model for promotion targeting, trained on randomized trials with holdout groups.

An offer is assumed to have a multiplicative effect on a customer's baseline orders, which are estimated from recent
purchase frequency. The lift is a product of one factor per code, age group, segment and audience, each shrunk
toward 1 so that a level unseen in the trials has no effect.

Randomization is stratified by month and audience. Outcomes are therefore centered within each stratum and weighted
by treatment minus propensity, which makes their sum an unbiased measure of the effect (Robinson, Econometrica 1988).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    exp,
    expr,
    greatest,
    least,
    lit,
    months_between,
    regr_intercept,
    regr_slope,
    signum,
    sort_array,
    struct,
    trim,
    trunc,
    upper,
    when,
    zeroifnull,
)

from tillmart.operators.frames import join_null_safe
from tillmart.sources.workspace import materialize

FACTORS = ("code", "age_decade", "segment", "audience")
MEMORY_MONTHS = 6

# Shrinkage prior: a level's observed effect gets half weight at this many expected weighted incremental orders.
PRIOR_ORDERS = 20


def extra_orders(
    offers_df: DataFrame, trial_sales_df: DataFrame, raw_df: DataFrame, cutoff: str
) -> DataFrame:
    """Predict ``extra_orders`` for each offer on or after ``cutoff``, using only outcomes from before it."""
    cutoff_date = lit(cutoff).cast("date")
    sales_df = trial_sales_df.where(col("order_date") < cutoff_date).select(
        "customer_id", "order_date", "order_no"
    )
    offers_df = offers_df.where("customer_id IS NOT NULL").withColumn(
        "is_over", col("valid_until") < cutoff_date
    )

    as_of_month = trunc(least("offered_on", cutoff_date), "month")
    prior_months = F.filter("months", lambda month: month["start"] < as_of_month)

    def add_decayed_activity(acc: Column, month: Column) -> Column:
        return acc + month["days"] * exp(
            months_between(month["start"], as_of_month) / MEMORY_MONTHS
        )

    activity = aggregate(prior_months, lit(0.0), add_decayed_activity)
    features_df = (
        offers_df.join(
            _build_customer_features(raw_df, sales_df), "customer_id", "left"
        )
        .join(
            _count_orders_during_offers(offers_df.where("is_over"), sales_df),
            "offer_id",
            "left",
        )
        .withColumns(
            {"activity": zeroifnull(activity), "code": upper(trim("promotion_code"))}
        )
        .fillna({"orders": 0})
        .drop("months")
    )
    features_df = materialize(features_df, "offers")

    regression_exprs = regr_intercept("orders", "activity"), regr_slope(
        "orders", "activity"
    )
    intercept, slope = (
        features_df.where("is_over AND is_held_out").agg(*regression_exprs).first()
    )
    features_df = features_df.withColumn(
        "baseline", max(intercept or 0, 0.01) + max(slope or 0, 0) * col("activity")
    )
    scored_df = join_null_safe(
        features_df.where(col("offered_on") >= cutoff_date),
        _estimate_lifts(features_df),
        FACTORS,
    )
    return scored_df.selectExpr(
        "offer_id", "customer_id", "baseline * lift AS extra_orders"
    )


def _build_customer_features(raw_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Return each customer's latest age decade and segment, and their number of purchase days per month."""
    purchase_dates_df = (
        raw_df.select("customer_id", "order_date")
        .union(sales_df.drop("order_no"))
        .distinct()
    )
    monthly_df = purchase_dates_df.groupBy(
        "customer_id", trunc("order_date", "month").alias("start")
    ).agg(count("*").alias("days"))
    history_df = monthly_df.groupBy("customer_id").agg(
        sort_array(collect_list(struct("start", "days"))).alias("months")
    )
    attributes_df = raw_df.groupBy("customer_id").agg(
        expr(
            "round(max(customer_age) FILTER (WHERE customer_age BETWEEN 0 AND 120), -1) AS age_decade"
        ),
        F.max(struct("order_date", "customer_segment"))["customer_segment"].alias(
            "segment"
        ),
    )
    return history_df.join(attributes_df, "customer_id", "left")


def _count_orders_during_offers(offers_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    offer_sales_df = offers_df.join(sales_df, "customer_id").where(
        "order_date BETWEEN offered_on AND valid_until"
    )
    return offer_sales_df.groupBy("offer_id").agg(
        count_distinct("order_no").alias("orders")
    )


def _estimate_lifts(offers_df: DataFrame) -> DataFrame:
    """Estimate ``lift`` per combination of factor levels. The windows run over one aggregated row per combination."""
    strata_keys = ["offered_on", "audience", "is_over"]
    offers_df = offers_df.withColumn(
        "sent", when(col("is_over"), (~col("is_held_out")).cast("double"))
    )
    strata_df = offers_df.groupBy(strata_keys).agg(
        avg("sent").alias("share"), expr("avg(orders - baseline) AS usual")
    )
    cells_df = (
        join_null_safe(offers_df, materialize(strata_df, "draws"), strata_keys)
        .groupBy(*FACTORS)
        .agg(
            expr(
                "zeroifnull(sum((sent - share) * (orders - baseline - usual))) AS effect"
            ),
            expr("zeroifnull(sum(share * (1 - share) * baseline)) AS exposure"),
        )
        .withColumn(
            "lift",
            expr("zeroifnull(try_divide(sum(effect) OVER (), sum(exposure) OVER ()))"),
        )
    )
    for factor in FACTORS:
        level_window = Window.partitionBy(factor)
        observed = F.sum("effect").over(level_window)
        expected = F.sum(col("exposure") * col("lift")).over(level_window)
        ratio = (observed * signum(expected) + PRIOR_ORDERS) / (
            F.abs(expected) + PRIOR_ORDERS
        )
        cells_df = cells_df.withColumn("lift", col("lift") * greatest(ratio, lit(0.0)))
    return materialize(cells_df.select(*FACTORS, "lift"), "lifts")
