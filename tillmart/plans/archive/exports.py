"""Validation and extraction for a table of archived files with ``run_id``, ``file_name`` and ``file_text``.

The required values are extracted from each file in the scan stage, so the full file text is never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_distinct,
    element_at,
    explode,
    forall,
    from_json,
    json_array_length,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillmart.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_single_json_value,
    starts_with_bracket,
    records,
)
from tillmart.functions.labels import mart_payment_label
from tillmart.operators.dedupe import latest
from tillmart.operators.frames import explode_variants
from tillmart.operators.trends import KPI_TOTALS
from tillmart.plans.marts.catalog import FULFILLMENT_LISTS
from tillmart.schema import to_ddl
from tillmart.sources.json_exports import FILE_NAMES, label_field


def _get_latest_files(files_df: DataFrame, content: Column) -> DataFrame:
    """Return ``content`` from the latest version of each file per run, even if that version is malformed."""
    versions_df = files_df.select(
        "run_id", "file_name", "written_at", "file_id", content
    )
    return latest(versions_df, ["run_id", "file_name"], ["written_at", "file_id"])


def _parse_latest_records(
    files_df: DataFrame, dataset: str, fields: dict[str, str]
) -> DataFrame:
    """Parse each run's latest ``dataset`` file into ``records`` with typed ``fields``; null if not a JSON array."""
    text = col("file_text")

    def extract_fields(record: Column) -> Column:
        return struct(
            *(
                record[name].try_cast(data_type).alias(name)
                for name, data_type in fields.items()
            )
        )

    content = when(
        starts_with_bracket(text, "[") & is_single_json_value(text),
        transform(records(text), extract_fields),
    )
    return _get_latest_files(
        files_df.where(col("file_name") == FILE_NAMES[dataset]),
        content.alias("records"),
    )


def _count_records(file_name: Column, text: Column) -> Column:
    """Count the records in a file, or return null if it is not a single complete JSON array or object."""
    lists = from_json(
        text,
        to_ddl(dict.fromkeys(FULFILLMENT_LISTS, "array<string>")),
        STRICT_JSON_OPTIONS,
    )
    list_record_count = sum(
        zeroifnull(array_size(lists[name])) for name in FULFILLMENT_LISTS
    )
    object_record_count = when(
        file_name == FILE_NAMES["fulfillment"], list_record_count
    ).otherwise(1)
    count = when(starts_with_bracket(text, "["), json_array_length(text)).when(
        starts_with_bracket(text, "{"), object_record_count
    )
    return when(is_single_json_value(text), count)


def check_file_status(files_df: DataFrame) -> DataFrame:
    """For each run and expected file, report whether the dashboard could load it, along with its record count."""
    expected_files = list(FILE_NAMES.values())
    record_count = _count_records(col("file_name"), col("file_text")).alias(
        "record_count"
    )
    latest_files_df = _get_latest_files(
        files_df.where(col("file_name").isin(expected_files)), record_count
    )
    status = (
        when(col("file_id").isNull(), "not_found")
        .when(col("record_count").isNull(), "invalid_json")
        .otherwise("ok")
    )
    return (
        files_df.select("run_id")
        .distinct()
        .withColumn("file_name", explode(lit(expected_files)))
        .join(latest_files_df, ["run_id", "file_name"], "left")
        .select(
            "run_id", "file_name", status.alias("status"), "file_id", "record_count"
        )
    )


def audit_payment_labels(files_df: DataFrame) -> DataFrame:
    """Return each payment label in the archive with its normalized form and its record and run counts."""
    field = label_field("payment_method")
    label = col("payment_method")
    return (
        _parse_latest_records(files_df, "payments", {field: "string"})
        .select("run_id", explode(col("records")[field]).alias("payment_method"))
        .groupBy("payment_method")
        .agg(
            mart_payment_label(label).alias("normal_label"),
            coalesce(label == mart_payment_label(label), lit(False)).alias("is_normal"),
            F.count("*").alias("record_count"),
            count_distinct("run_id").alias("run_count"),
        )
    )


def extract_monthly_series(files_df: DataFrame) -> DataFrame:
    """Return the values of each KPI per run, in file order, for files with at least two months.

    Missing values default to 0, except for customers: older exports lack that field, so their series is omitted.
    """
    field = label_field("year_month")
    months = col("records")[field]
    series = {name: {"points": col("records")[name]} for name in KPI_TOTALS}
    return (
        _parse_latest_records(
            files_df, "monthly", {field: "string"} | dict.fromkeys(KPI_TOTALS, "double")
        )
        .where(array_size("records") >= 2)
        .select(
            "run_id",
            element_at(months, 1).alias("first_month"),
            element_at(months, -1).alias("last_month"),
            explode_variants("metric", series),
        )
        .where(
            (col("metric") != "customers_count")
            | forall("points", lambda point: point.isNotNull())
        )
        .select(
            "run_id",
            "metric",
            "first_month",
            "last_month",
            transform("points", zeroifnull).alias("points"),
        )
    )
