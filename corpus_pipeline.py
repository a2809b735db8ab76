"""Corpus pipeline that filters the documents in a data directory and packs them into training sequences."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.llm import stages

STAGES = [
    ("language_id", stages.keep_identified),
    ("quality_classifier", stages.keep_good),
    ("simhash_near_dedup", stages.keep_distinct),
    ("benchmark_decontamination", stages.keep_uncontaminated),
    ("best_fit_packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per piece of each document that passes all filters, with its token IDs and sequence position."""
    return stages.run_stages(spark, STAGES, sf_dir)
