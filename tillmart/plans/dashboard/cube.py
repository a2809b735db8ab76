"""KPI cube over month, category and channel, including the "all" rollup of each dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when

from tillmart.functions.months import format_month
from tillmart.operators.measures import sum_by_keys, measures
from tillmart.operators.month_ranges import FACETS, range_index
from tillmart.operators.sales import Sales

CUBE_TOTALS = (
    "line_count",
    "revenue",
    "profit",
    "units_sold",
    "orders_count",
    "customers_count",
)


def filter_cube(sales: Sales) -> DataFrame:
    """Build the cube, with a flag per dimension to distinguish the "all" rollup from an actual null.

    ``CUBE`` with two distinct counts would shuffle every line 24 times. The month-range index shuffles each
    id once: a single month aggregates all of its visits, while "all months" aggregates only first visits.
    """
    is_first_visit = col("previous_month").isNull()
    cells = range_index(sales, CUBE_TOTALS, list(FACETS)).withColumn(
        "all_months",
        explode(when(is_first_visit, lit([False, True])).otherwise(lit([False]))),
    )
    keys = {
        "all_months": col("all_months"),
        "all_categories": col("any_category"),
        "all_channels": col("any_channel"),
        "year_month": when(~col("all_months"), format_month(col("month"))),
        "product_category": col("category"),
        "sales_channel": col("channel"),
    }
    cube = sum_by_keys(
        cells, [column.alias(name) for name, column in keys.items()], CUBE_TOTALS
    )
    return cube.select(*keys, *measures(*CUBE_TOTALS))
