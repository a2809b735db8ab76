"""Naming, serialization and I/O for the dashboard's JSON files.

As in the ``stored_exports`` archive, a set of files is represented as a table with ``file_name`` and ``file_text``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, to_json

# Maps each dashboard dataset to its file name.
FILE_NAMES = {
    "kpis": "kpis_summary.json",
    "monthly": "monthly_sales_trend.json",
    "categories": "category_performance.json",
    "subcategories": "subcategory_performance.json",
    "regional": "regional_performance.json",
    "channels": "sales_channel_distribution.json",
    "segments": "customer_segments.json",
    "demographics": "customer_demographics.json",
    "payments": "payment_methods.json",
    "products": "top_10_products.json",
    "fulfillment": "fulfillment_and_returns.json",
}


def label_field(column: str) -> str:
    """Return the JSON field name of a label or period column, such as ``Product_ID``. Measures stay lowercase."""
    return "_".join(
        "ID" if word == "id" else word.capitalize() for word in column.split("_")
    )


def as_json(value: Column) -> Column:
    """Serialize a struct or array to JSON, preserving null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def write_document(document_df: DataFrame, export_dir: str, dataset: str) -> None:
    """Overwrite a dataset's export: a directory named after its file, with the document as the only part file."""
    document_df.select("file_text").write.mode("overwrite").text(
        f"{export_dir}/{FILE_NAMES[dataset]}"
    )


def read_documents(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the exports in a directory, whether written by :func:`write_document` or stored as plain files."""
    file_name = regexp_extract("_metadata.file_path", r"([^/]+?)(/part-[^/]*)?\z", 1)
    files_df = spark.read.text(export_dir, wholetext=True, recursiveFileLookup=True)
    return files_df.select(
        file_name.alias("file_name"), col("value").alias("file_text")
    )
