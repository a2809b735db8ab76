"""Queries that apply each text operator to a full table in a data directory, returning one row per document or page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha1,
    sha2,
    size,
    when,
)

from tillmart.llm.corpus import held_out, read_corpus, read_training_labels
from tillmart.llm.decontamination import with_contamination
from tillmart.llm.html_extraction import induce_wrappers, with_main_text
from tillmart.llm.language_id import fit_language_id_model, with_language
from tillmart.llm.lm_scoring import score_documents
from tillmart.llm.packing import pack_pieces
from tillmart.llm.quality_classifier import (
    fit_quality_classifier,
    with_evidence,
    with_pooled_quality,
)
from tillmart.llm.quality_rules import fit_decision_list, with_rule_verdicts
from tillmart.llm.simhash import find_near_duplicate_groups
from tillmart.llm.tokenizing import default_tokenizer_path, tokenize_into_pieces
from tillmart.llm.warc import read_archives, resolve_revisits, write_archives
from tillmart.sources.workspace import materialize, new_scratch_path


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model fitted on the training split."""
    docs = read_corpus(spark, data_dir)
    predictions_df = with_language(
        docs, fit_language_id_model(docs.where(~held_out("language")))
    )
    return predictions_df.select(
        "doc_id", held_out("language"), "lang_pred", "score", "ambiguous"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is good, using ``source`` as the host and ``lang`` as the path."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "source", "lang")
    scored_df = with_evidence(
        docs, fit_quality_classifier(docs, read_training_labels(spark, data_dir))
    )
    pooled_df = with_pooled_quality(
        materialize(scored_df.drop("text"), "evidence"),
        host=col("source"),
        path=col("lang"),
    )
    return pooled_df.select(
        "doc_id", held_out("quality"), "text_score", "site_prior", "score", "kept"
    )


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the baseline filter and the rules learned from labels."""
    docs = read_corpus(spark, data_dir)
    evaluated_df = with_rule_verdicts(
        docs, fit_decision_list(docs, read_training_labels(spark, data_dir))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated_df.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a digest of the matched item IDs."""
    contamination_df = with_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated", "longest_match"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability and perplexity under a trigram model fitted on the training split."""
    scored_df = score_documents(
        read_corpus(spark, data_dir), train=~held_out("language_model")
    )
    metric_columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    perplexity = F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity")
    return scored_df.select(
        "doc_id", held_out("language_model"), *metric_columns, perplexity
    )


def document_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum in place of its token IDs."""
    pieces = tokenize_into_pieces(
        read_corpus(spark, data_dir), tokenizer_file or default_tokenizer_path()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using wrappers induced from the same pages."""
    pages = read_corpus(spark, data_dir, "pages")
    extracted_df = with_main_text(pages, induce_wrappers(pages))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return the size and digest of each record's resolved payload."""
    manifest = write_archives(
        read_corpus(spark, data_dir, "pages"),
        output_dir or new_scratch_path(spark, "warc"),
    )
    records = read_archives(manifest).select(
        col("headers")["page-id"].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        *["record_type", "record_id", "refers_to_id", "error"],
    )
    resolved_df = resolve_revisits(
        records, ["page_id", "payload_bytes", "payload_digest"]
    )
    refers_to = when(col("record_type") == "revisit", col("original.page_id")).alias(
        "refers_to"
    )
    payload_columns = ["original.payload_bytes", "original.payload_digest"]
    return resolved_df.select(
        "page_id", *payload_columns, "record_type", refers_to, "error"
    )
