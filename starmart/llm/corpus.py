"""Read the tables in a corpus directory and train models on its labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.language_id import LanguageModel, train_language_model
from starmart.llm.toxicity import ToxicityModel, train_toxicity_model

NUM_FOLDS = 5


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the held-out test fold (one of five)."""
    return _fold_id().eqNullSafe(0)


def build_language_model(spark: SparkSession, corpus_dir: str) -> LanguageModel:
    """Train the language ID model on the corpus documents, excluding null and held-out ids."""
    return train_language_model(
        read_corpus_table(spark, corpus_dir).filter(_fold_id() != 0)
    )


def build_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train the toxicity model on the corpus labels, excluding the held-out fold."""
    train_labels = read_corpus_table(spark, corpus_dir, "labels").filter(
        _fold_id() != 0
    )
    return train_toxicity_model(read_corpus_table(spark, corpus_dir), train_labels)


def _fold_id() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
