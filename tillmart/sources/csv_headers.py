"""Load CSV files by mapping columns from each file's header row.

Each line's fields are rearranged into the standard order before the usual validation. The column mapping is
joined to the lines as data, so a single query plan handles any number of file layouts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
    year,
)

from tillmart.functions.csv_fields import FIELD_PATTERN
from tillmart.operators.frames import with_optimizer_barrier
from tillmart.schema import LINE_COLUMNS, REQUIRED_COLUMNS
from tillmart.sources.csv_exports import REJECTED, check_lines
from tillmart.sources.workspace import materialize

YEAR_FIELD_INDEX = LINE_COLUMNS.index("order_year")


def check_lines_by_header(lines: DataFrame) -> DataFrame:
    """Validate like ``check_lines``, mapping columns by header. Expects whole files from ``read_csv_files``.

    Header matching ignores case, quoting and position; for duplicate names, the first is used. Unknown columns are
    ignored and missing ones are null, except ``Order_Year``, which is derived from the date. If a required column is
    missing, every line of the file is rejected as ``bad_header``. Empty lines and repeated headers are skipped.
    """
    source_text = col("source_text")
    fields = col("source_fields")
    field_indices = col("places")
    df = lines.withColumnRenamed("line_text", "source_text").join(
        _detect_header_layouts(lines), "file_path"
    )
    df = df.withColumn(
        "source_fields", with_optimizer_barrier(_split_raw_fields(source_text))
    )

    def resolve_field(source_index: Column, target_index: Column) -> Column:
        # Use 0 as a placeholder so a missing year passes validation. It is derived after the date is parsed.
        return when(
            (target_index == YEAR_FIELD_INDEX) & (source_index < 0), "0"
        ).otherwise(get(fields, source_index))

    reordered = array_join(transform(field_indices, resolve_field), ",", "")
    # Quote the first field so that a record cannot be mistaken for a header.
    reordered = regexp_replace(reordered, r'\A([^",]+)', '"$1"')
    is_well_formed = (array_join(fields, ",") == source_text) & (
        size(fields) == col("width")
    )
    normalized = (
        when((source_text == "") | (source_text == col("header")), "")
        .when(is_well_formed, reordered)
        .otherwise('"')
    )
    year_is_absent = (field_indices[YEAR_FIELD_INDEX] < 0).alias("year_is_absent")
    validated_df = check_lines(
        df.select(
            "file_name",
            source_text,
            "lacking",
            year_is_absent,
            with_optimizer_barrier(normalized).alias("line_text"),
        )
    )

    has_bad_header = col("lacking").isNotNull()
    return validated_df.withColumns(
        {
            "line_text": source_text,
            "order_year": when(col("year_is_absent"), year("order_date")).otherwise(
                col("order_year")
            ),
            "status": when(has_bad_header, REJECTED).otherwise(col("status")),
            "reason": when(has_bad_header, "bad_header").otherwise(col("reason")),
            "bad_column": coalesce("lacking", "bad_column"),
        }
    ).drop("source_text", "lacking", "year_is_absent")


def _split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first malformed field."""
    return regexp_extract_all(concat(line, lit(",")), lit(rf"\G({FIELD_PATTERN}),"))


def _detect_header_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's header, standard column indices (-1 if missing) and first missing required column."""
    first_splits_df = lines.where("split_start = 0").withColumn(
        "order", monotonically_increasing_id()
    )
    headers_df = first_splits_df.groupBy("file_path").agg(
        min_by("line_text", "order").alias("header")
    )
    header_names = transform(
        _split_raw_fields(col("header")), lambda name: lower(btrim(name, lit('" ')))
    )
    field_indices = transform(
        lit(list(LINE_COLUMNS)),
        lambda name: array_position("names", name).cast("int") - 1,
    )
    missing_column = get(
        array_except(
            lit([name for name in REQUIRED_COLUMNS if name != "order_year"]), "names"
        ),
        0,
    )
    layout_columns = {
        "width": size("names"),
        "places": field_indices,
        "lacking": missing_column,
    }
    return materialize(
        headers_df.withColumn("names", header_names)
        .withColumns(layout_columns)
        .drop("names"),
        "csv-layouts",
    )
