"""Period-over-period trends for the four KPI cards."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tillmart.functions.numbers import change_pct
from tillmart.operators.frames import explode_variants

# Maps each KPI card's metric to its total column.
KPI_METRICS = {
    "revenue": "revenue",
    "profit": "profit",
    "orders": "orders_count",
    "customers": "customers_count",
}
KPI_TOTALS = tuple(KPI_METRICS.values())

TREND_COLUMNS = ("current_value", "previous_value", "trend_pct", "direction")


def compute_trends(
    df: DataFrame, keys: list[str], get_previous: Callable[[str], Column]
) -> DataFrame:
    """Expand each row of KPI totals to one trend row per ``metric``. ``get_previous`` returns a total's prior value."""
    decimal_type = "decimal(30,2)"
    metrics = {
        metric: {
            "now": col(total).cast(decimal_type),
            "before": get_previous(total).cast(decimal_type),
        }
        for metric, total in KPI_METRICS.items()
    }
    current, previous = col("now"), col("before")
    return df.select(*keys, explode_variants("metric", metrics)).select(
        *keys,
        "metric",
        current.cast("double").alias("current_value"),
        previous.cast("double").alias("previous_value"),
        change_pct(current, previous, digits=1).alias("trend_pct"),
        when(previous != 0, when(current >= previous, "up").otherwise("down")).alias(
            "direction"
        ),
    )
