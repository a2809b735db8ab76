"""Customer lifetime metrics and RFM scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count_distinct,
    datediff,
    map_from_entries,
    struct,
)

from tillmart.operators.measures import build_additive_terms, measures, build_sum_exprs
from tillmart.operators.quantiles import compute_percentiles
from tillmart.operators.sales import Sales
from tillmart.sources.workspace import materialize

# Maps each score to its input expression, signed so that higher is better.
RFM_SCORE_INPUTS = {
    "recency_score": "-recency_days",
    "frequency_score": "orders_count",
    "spend_score": "revenue",
}
QUINTILES = (20, 40, 60, 80)


def compute_lifetime_metrics(sales: Sales) -> DataFrame:
    """Return materialized lifetime metrics, one row per identified customer.

    ``recency_days`` is relative to the latest sale in the dataset, including anonymous sales.
    """
    lines = sales.lines(
        "customer_id", "order_id", "order_date", "sales_amount", "profit"
    )
    customers = materialize(
        lines.select(
            "customer_id",
            "order_id",
            "order_date",
            *build_additive_terms("revenue", "profit"),
        )
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            count_distinct("order_id").alias("orders_count"),
            *build_sum_exprs("revenue", "profit"),
        ),
        "customers",
    )
    recency = datediff(customers.agg(F.max("last_date")).scalar(), "last_date").alias(
        "recency_days"
    )
    return customers.dropna(subset="customer_id").select(
        "customer_id",
        "first_date",
        "last_date",
        recency,
        "orders_count",
        *measures("revenue", "profit"),
    )


def score_customers(sales: Sales) -> DataFrame:
    """Return lifetime metrics with RFM scores from 1 to 5, adding a point per full 20% of customers ranked lower.

    This is equivalent to adding a point for each quintile boundary that the metric exceeds, so customers are
    compared against twelve thresholds without another sort or shuffle.
    """
    customers = compute_lifetime_metrics(sales)
    score_inputs = customers.selectExpr(
        *(f"{expr} AS {score}" for score, expr in RFM_SCORE_INPUTS.items())
    )
    map_entry = struct(
        "column_name", array(*(f"p{percentile}" for percentile in QUINTILES))
    )
    thresholds = compute_percentiles(
        score_inputs, list(RFM_SCORE_INPUTS), QUINTILES
    ).agg(map_from_entries(collect_list(map_entry)))

    def build_score_expr(score: str) -> Column:
        threshold_checks = (
            f"int({RFM_SCORE_INPUTS[score]} > thresholds['{score}'][{n}])"
            for n in range(len(QUINTILES))
        )
        return F.expr(" + ".join(["1", *threshold_checks]))

    with_thresholds = customers.withColumn("thresholds", thresholds.scalar())
    return with_thresholds.withColumns(
        {score: build_score_expr(score) for score in RFM_SCORE_INPUTS}
    ).drop("thresholds")
