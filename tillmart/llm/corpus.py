"""Readers for the corpus tables in a data directory, and the holdout split for each model type."""

from pyspark.sql import Column, DataFrame, SparkSession

from tillmart.llm.columns import in_fold

# Model type -> (fold held out for evaluation, number of folds).
HOLDOUT_FOLDS = {"language": (2, 4), "language_model": (1, 5), "quality": (0, 5)}


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(model: str) -> Column:
    return in_fold(*HOLDOUT_FOLDS[model]).alias("held_out")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").where(~held_out("quality"))
