"""Infer CSV column types from their values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, when

from tillmart.functions.csv_fields import cast_field
from tillmart.operators.frames import create_values_df, union_all
from tillmart.schema import LINE_COLUMNS
from tillmart.sources.csv_exports import with_parsed_fields

# Ordered from narrowest to widest. A column that matches none falls back to string.
CANDIDATE_TYPES = ("int", "bigint", "double", "date")


def infer_types(lines: DataFrame) -> DataFrame:
    """For each column, count the values castable to each type and pick the first type that fits them all.

    Malformed lines are ignored.
    """
    well_formed = with_parsed_fields(lines).where("fields IS NOT NULL")
    values = well_formed.selectExpr("posexplode(array(fields.*)) AS (position, text)")
    all_positions = create_values_df(
        lines.sparkSession, "position", range(len(LINE_COLUMNS))
    )

    # Numbers and dates start with a sign or digit, which sort before ":", so later values can skip pattern matching.
    candidate = when(col("text") < ":", col("text"))
    counts = {
        f"{name}_count": F.count(cast_field(candidate, name))
        for name in CANDIDATE_TYPES
    }
    matching_types = [
        when(expr(f"filled_count > 0 AND {name}_count = filled_count"), name)
        for name in CANDIDATE_TYPES
    ]
    return (
        union_all([values, all_positions])
        .groupBy("position")
        .agg(
            F.count("text").alias("filled_count"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .select(
            get(lit(list(LINE_COLUMNS)), "position").alias("column_name"),
            (col("position") + 1).alias("column_no"),
            "filled_count",
            *counts,
            coalesce(*matching_types, lit("string")).alias("inferred_type"),
        )
    )
