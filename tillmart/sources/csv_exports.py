"""Parse and validate the tills' CSV exports, producing typed records and rejected lines.

An export is represented as a DataFrame with ``file_name`` and ``line_text``, whether it is read from files or
from the ``transaction_csv`` table, in batch or streaming mode. Each line is validated independently, so a
malformed line never affects another and no shuffle is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when

from tillmart.functions.csv_fields import split_fields, cast_field
from tillmart.operators.frames import with_optimizer_barrier
from tillmart.schema import LINE_COLUMNS, LINE_TYPES, REQUIRED_COLUMNS
from tillmart.sources.tables import BATCH_BYTES

SKIPPED = "skipped"
ACCEPTED = "accepted"
REJECTED = "rejected"

FILE_COLUMNS = (
    "_metadata.file_name AS file_name",
    "_metadata.file_path AS file_path",
    "_metadata.file_block_start AS split_start",
    "value AS line_text",
)


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from a CSV file, directory or glob pattern. Large files are split across tasks."""
    return spark.read.text(path).selectExpr(*FILE_COLUMNS)


def stream_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream raw lines from existing and newly arriving CSV files in a directory."""
    return (
        spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
        .text(path)
        .selectExpr(*FILE_COLUMNS)
    )


def with_parsed_fields(
    lines: DataFrame, columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Add ``is_skipped`` and ``fields``, a struct of 36 strings that is null for skipped and malformed lines.

    Empty lines and headers are skipped anywhere in a file, because exports may be concatenated.
    """
    line = col("line_text")
    is_skipped = line.rlike(rf"(?i)\A(\z|{columns[0]},)")
    fields = when(~is_skipped, split_fields(line, columns))
    return lines.select(
        "*",
        is_skipped.alias("is_skipped"),
        with_optimizer_barrier(fields).alias("fields"),
    )


def check_lines(lines: DataFrame, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Parse and validate each line, adding the 36 typed columns and a ``status``.

    For rejected lines, ``reason`` and ``bad_column`` describe the first error. ``columns`` gives the CSV field order.
    """
    cast_columns = [name for name in columns if LINE_TYPES[name] != "string"]
    typed_values = struct(
        *(
            cast_field(col(f"fields.{name}"), LINE_TYPES[name]).alias(name)
            for name in cast_columns
        )
    )
    # Each step gets its own generator as a barrier. A single generated method would be too large for the JVM to compile.
    return (
        with_parsed_fields(lines, columns)
        .withColumn("typed", with_optimizer_barrier(typed_values))
        .withColumn(
            "fault",
            with_optimizer_barrier(_first_validation_error(columns, cast_columns)),
        )
        .selectExpr(
            *lines.columns,
            *(
                f"typed.{name}" if name in cast_columns else f"fields.{name}"
                for name in LINE_COLUMNS
            ),
            f"if(is_skipped, '{SKIPPED}', if(fault IS NULL, '{ACCEPTED}', '{REJECTED}')) AS status",
            "fault[0] AS reason",
            "fault[1] AS bad_column",
        )
    )


def _first_validation_error(
    columns: Sequence[str], cast_columns: Sequence[str]
) -> Column:
    """Return an array of the rejection reason and the leftmost column causing it, or null if there is no error."""
    cases = [
        "WHEN is_skipped THEN NULL",
        "WHEN fields IS NULL THEN array('bad_shape', NULL)",
    ]
    for name in cast_columns:
        cases.append(
            f"WHEN fields.{name} IS NOT NULL AND typed.{name} IS NULL THEN array('bad_value', '{name}')"
        )
    for name in sorted(REQUIRED_COLUMNS, key=columns.index):
        cases.append(f"WHEN fields.{name} IS NULL THEN array('missing_key', '{name}')")
    return expr(f"CASE {' '.join(cases)} END")


def _get_provenance_columns(validated_df: DataFrame) -> list[str]:
    return [
        name
        for name in ("line_id", "file_name", "line_no")
        if name in validated_df.columns
    ]


def get_accepted_records(
    validated_df: DataFrame, *provenance_columns: str
) -> DataFrame:
    """Return accepted records, including duplicates, with any ``provenance_columns`` such as ``file_name`` first."""
    return validated_df.where(col("status") == ACCEPTED).selectExpr(
        *provenance_columns, *LINE_COLUMNS
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return rejected lines with their original text, provenance columns and rejection reason."""
    rejected_df = validated_df.where(col("status") == REJECTED)
    return rejected_df.select(
        *_get_provenance_columns(validated_df), "reason", "bad_column", "line_text"
    )
