"""Pipeline stages that turn raw documents into training sequences.

Each stage takes ``(spark, docs, data_dir)`` and fits any models it needs on ``docs`` and the auxiliary tables in
``data_dir``. All but the last return the filtered documents with their columns unchanged. Because the stages share
executors, each one configures the session to use small Arrow batches.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from tillmart.llm.corpus import held_out, read_corpus, read_training_labels
from tillmart.llm.decontamination import with_contamination
from tillmart.llm.language_id import fit_language_id_model, with_language
from tillmart.llm.memory import limit_arrow_batch_size
from tillmart.llm.packing import pack_pieces
from tillmart.llm.quality_classifier import (
    fit_quality_classifier,
    with_evidence,
    with_pooled_quality,
)
from tillmart.llm.simhash import drop_near_duplicates
from tillmart.llm.tokenizing import default_tokenizer_path, tokenize_into_pieces
from tillmart.sources.workspace import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language is ambiguous, including those with null text or no letters."""
    limit_arrow_batch_size(spark)
    model = fit_language_id_model(docs.where(~held_out("language")))
    return (
        with_language(_with_doc_struct(docs, "text"), model)
        .where("NOT ambiguous")
        .select("doc.*")
    )


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that have no words or are more likely low quality than not, given their text and source."""
    limit_arrow_batch_size(spark)
    scored = with_evidence(
        _with_doc_struct(docs, "text"),
        fit_quality_classifier(docs, read_training_labels(spark, data_dir)),
    )
    pooled = with_pooled_quality(
        scored.drop("text"), host=col("doc.source"), path=col("doc.lang")
    )
    return pooled.where("kept").select("doc.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate group."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null and empty texts are kept."""
    limit_arrow_batch_size(spark)
    flagged = with_contamination(
        _with_doc_struct(docs, "text"), read_corpus(spark, data_dir, "benchmark")
    )
    return flagged.where("NOT contaminated").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document piece with its token ids and position in a packed sequence. Null text counts as empty."""
    limit_arrow_batch_size(spark)
    return pack_pieces(tokenize_into_pieces(docs, default_tokenizer_path())).withColumn(
        "ids_crc32", crc32("ids")
    )


def run_stages(
    spark: SparkSession, stages: Iterable[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run the named stages on the corpus in ``data_dir``, materializing each result as Parquet for the next stage."""
    docs = read_corpus(spark, data_dir)
    for name, stage in stages:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def _with_doc_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` and nest the full row in a ``doc`` struct so operator outputs cannot overwrite it."""
    return docs.select(*input_cols, struct("*").alias("doc"))
