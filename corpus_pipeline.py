"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder whose
labelled documents are used to train the models. Each stage's output is written as Parquet and read
back by the next. All stages except the last preserve their input columns, regardless of name. Every
stage processes texts of any length without truncation, treats null and duplicate ids like any
other id, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import (
    read_corpus_table,
    build_language_model,
    build_toxicity_model,
)
from starmart.llm.language_id import identify_languages
from starmart.llm.packing import packing_manifest
from starmart.llm.secret_scan import MASK, redact_secrets
from starmart.llm.toxicity import score_toxicity
from starmart.llm.weighted_minhash import drop_near_duplicates
from starmart.llm.word_memo import resolve_tokenizer_path
from starmart.session import build_session, create_scratch_folder
from starmart.storage.folders import Folder
from starmart.storage.writing import new_write_id

MIN_LANGUAGE_SCORE = 0.25
# The score is only relative to the other trained languages, so gibberish can also score highly.
MIN_LANGUAGE_FIT = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not clearly match a corpus language."""
    model = build_language_model(spark, sf_dir)
    identified_df = identify_languages(_wrap_rows_with_text(docs), model, with_fit=True)
    meets_min_fit = F.col("fit") >= MIN_LANGUAGE_FIT
    return identified_df.filter(
        (F.col("score") >= MIN_LANGUAGE_SCORE) & meets_min_fit
    ).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with a toxicity probability above 0.5. Null and empty texts count as non-toxic."""
    scored_df = score_toxicity(
        _wrap_rows_with_text(docs), build_toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(F.col("predicted") == 0).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets and recompute ``n_chars``, if present, for the masked texts."""
    masked_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    masked_length = F.when(F.contains("text", F.lit(MASK)), F.length("text"))
    return masked_df.withColumn("n_chars", F.coalesce(masked_length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null text is treated as empty."""
    return packing_manifest(docs, resolve_tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing manifest.

    Each stage is checkpointed under its name in ``output``, or in a scratch folder by default.
    Rerunning with the same ``output`` resumes after the last completed stage.
    """
    output_dir = (
        Folder(spark, output) if output else create_scratch_folder(spark, "pipeline")
    )
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        if not output_dir.holds(name):
            temp_dir = output_dir / f"draft_{new_write_id()}"
            stage(spark, docs, sf_dir).write.parquet(temp_dir.path)
            temp_dir.move_to(output_dir / name)
        docs = spark.read.parquet((output_dir / name).path)
    return docs


def _wrap_rows_with_text(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so operators cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("row"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of every stage")
    args = parser.parse_args()
    run(build_session(), args.corpus, args.output)


if __name__ == "__main__":
    main()
