"""Column expressions shared by the text operators."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    lower,
    regexp_extract,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmart.llm.arrays import iter_text_slices

URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*(?:/([^/?#]*)/)?"


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def apply_text_udf(
    func: Callable[[pa.Array], Mapping], ddl: str, slice_bytes: int = 2**20
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, returning a struct with the schema ``ddl``.

    ``func`` receives whole texts in slices of about ``slice_bytes``, with nulls as empty strings, and returns the
    values of each field. Its memory use therefore depends on the slice size or longest text, not the partition size.
    """
    schema = ddl_to_arrow_schema(ddl)

    @arrow_udf(ddl)
    def compute_fields(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(func(chunk), schema)
            for _, chunk in iter_text_slices(texts, slice_bytes)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return compute_fields("text")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand the fields of ``struct`` into top-level columns, replacing columns of the same name.

    The ``inline`` generator stops Spark from recomputing the struct for each downstream filter on a field.
    """
    fields = inline(array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    other_columns = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*other_columns, fields)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document's ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host of a URL, or an empty string if there is none."""
    return coalesce(lower(regexp_extract(url, URL_PATTERN, 1)), lit(""))


def url_section(url: Column | str) -> Column:
    """Extract the first directory of a URL's path, or an empty string if there is none."""
    return coalesce(regexp_extract(url, URL_PATTERN, 2), lit(""))
