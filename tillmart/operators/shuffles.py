"""Helpers that keep shuffles small and tasks within memory at any row count.

Spark sizes tasks by a fixed partition count and by compressed bytes. Sales data compresses so well that such a task
holds many times more rows than it can sort or hash without spilling. This module sizes tasks by row count instead.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    isnull,
    octet_length,
    posexplode,
    struct,
    when,
)

from tillmart.sources.workspace import materialize

# Target rows per task, for full sales lines and for ids with a few labels respectively.
TASK_LINES = 350_000
TASK_IDS = 1_000_000

# Spark writes up to this many shuffle partitions without buffering rows. Tasks may double in size before exceeding it.
BYPASS_MERGE_THRESHOLD = 200

PACKED_COLUMNS = ("_joined", "_verbatim")
BETWEEN_TEXTS, NO_TEXT = "chr(31)", "chr(30)"

# The minimum row count at which dictionary encoding pays off, and the approximate sample size for building codebooks.
MIN_CODED_ROWS = 1_000_000
CODEBOOK_SAMPLE_ROWS = 200_000

# These limit a broadcast codebook to 8 MB of text.
MAX_CODES = 2**15
MAX_CODED_BYTES = 256


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_tasks: float
) -> DataFrame:
    """Repartition by ``keys``, sized for an estimated ``num_tasks``. Up to one task, Spark picks the partition count."""
    if num_tasks <= 1:
        return df.repartition(*keys)
    cores = df.sparkSession.sparkContext.defaultParallelism
    rounded_tasks = math.ceil(num_tasks / cores) * cores
    return df.repartition(
        max(
            min(rounded_tasks, BYPASS_MERGE_THRESHOLD), math.ceil(num_tasks / 2), cores
        ),
        *keys,
    )


def estimate_tasks_for_lines(row_count: int) -> float:
    return row_count / TASK_LINES


def estimate_tasks_for_ids(row_count: int) -> float:
    return row_count / TASK_IDS


@dataclass(frozen=True)
class PackedTexts:
    """Packs string columns into the two ``PACKED_COLUMNS`` for a shuffle. Equal inputs give equal packed values.

    Concatenation removes the per-column offset and padding, which take more space than a short label. Strings that
    could not be split again, because they contain a reserved marker or invalid UTF-8, are kept verbatim in an array.
    """

    names: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, but: Collection[str]) -> "PackedTexts":
        return cls(
            [
                name
                for name, data_type in df.dtypes
                if data_type == "string" and name not in but
            ]
        )

    def pack(self, df: DataFrame) -> DataFrame:
        if not self.names:
            return df
        other_cols = [name for name in df.columns if name not in self.names]
        is_packable = f"is_valid_utf8(_all) AND NOT contains(_bare, {BETWEEN_TEXTS}) AND NOT contains(_bare, {NO_TEXT})"
        return (
            df.selectExpr(*other_cols, f"array({', '.join(self.names)}) AS _texts")
            .selectExpr("*", f"array_join(_texts, {BETWEEN_TEXTS}, {NO_TEXT}) AS _all")
            .selectExpr("*", "array_join(_texts, '') AS _bare")
            .selectExpr("*", f"{is_packable} AS _is_plain")
            .selectExpr(
                *other_cols,
                "if(_is_plain, _all, NULL) AS _joined",
                "if(_is_plain, NULL, _texts) AS _verbatim",
            )
        )

    def unpack(self, df: DataFrame) -> DataFrame:
        if not self.names:
            return df
        other_cols = [name for name in df.columns if name not in PACKED_COLUMNS]
        return df.selectExpr(
            *other_cols,
            f"coalesce(_verbatim, split(_joined, {BETWEEN_TEXTS})) AS _texts",
            f"if(_verbatim IS NULL, {NO_TEXT}, NULL) AS _gap",
        ).selectExpr(
            *other_cols,
            *(
                f"nullif(get(_texts, {i}), _gap) AS {name}"
                for i, name in enumerate(self.names)
            ),
        )


@dataclass(frozen=True)
class Codebook:
    """Dictionary-encodes correlated string columns, such as a store's address, as a single integer for a shuffle.

    ``table`` has one row with an array of their frequent combinations. It is materialized so that every task sees the
    same codes. Other combinations fall back to packed strings, so encoding is lossless whatever the codebook contains.
    """

    texts: PackedTexts
    table: DataFrame

    @classmethod
    def of(cls, sample_df: DataFrame, columns: Sequence[str]) -> "Codebook":
        packer = PackedTexts(columns)
        counts_df = (
            packer.pack(sample_df)
            .where(octet_length("_joined") <= MAX_CODED_BYTES)
            .groupBy("_joined")
            .count()
        )
        frequent_df = counts_df.orderBy(desc("count"), "_joined").limit(MAX_CODES)
        return cls(
            packer,
            materialize(
                frequent_df.select(collect_list("_joined").alias("entries")), "codebook"
            ),
        )

    @property
    def columns(self) -> tuple[str, str]:
        """The names of the code column and of the fallback column for values without a code."""
        return f"_code_{self.texts.names[0]}", f"_rare_{self.texts.names[0]}"

    def encode(self, df: DataFrame) -> DataFrame:
        code_col, fallback_col = self.columns
        entries_df = self.table.select(posexplode("entries").alias(code_col, "_joined"))
        encoded_df = self.texts.pack(df).join(broadcast(entries_df), "_joined", "left")
        return encoded_df.withColumn(
            fallback_col, when(isnull(code_col), struct(*PACKED_COLUMNS))
        ).drop(*PACKED_COLUMNS)

    def decode(self, df: DataFrame) -> DataFrame:
        code_col, fallback_col = self.columns
        # Use an array lookup, because the optimizer would eliminate a sort that precedes a join.
        decoded = coalesce(
            get(self.table.scalar(), col(code_col)), f"{fallback_col}._joined"
        )
        packed_df = df.withColumns(
            {"_joined": decoded, "_verbatim": col(f"{fallback_col}._verbatim")}
        )
        return self.texts.unpack(packed_df.drop(code_col, fallback_col))


def build_codebooks(
    df: DataFrame, row_count: int, column_groups: Sequence[Sequence[str]]
) -> list[Codebook]:
    """Build a codebook per group of string columns, ignoring columns not in ``df``. Small inputs get no codebooks."""
    present_groups = [
        names
        for group in column_groups
        if (names := [name for name in group if name in df.columns])
    ]
    if row_count < MIN_CODED_ROWS or not present_groups:
        return []
    strings_df = df.select(*(name for names in present_groups for name in names))
    sample_df = materialize(
        strings_df.sample(min(1.0, CODEBOOK_SAMPLE_ROWS / row_count), seed=0), "texts"
    )
    return [Codebook.of(sample_df, names) for names in present_groups]
