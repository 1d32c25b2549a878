"""Queries that run each operator on a full corpus table with its standard parameters.

The folder contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``<name>.parquet``.
Large outputs such as token ids are reported as digests, which can be compared between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.byte_bpe import Vocabulary, round_trip
from starmart.llm.corpus import (
    read_corpus_table,
    is_held_out,
    build_language_model,
    build_toxicity_model,
)
from starmart.llm.language_id import identify_languages
from starmart.llm.license_scan import find_licenses
from starmart.llm.nearest_neighbours import build_index, search_index
from starmart.llm.packing import packing_manifest
from starmart.llm.pivot_dedup import find_embedding_duplicates
from starmart.llm.secret_scan import BASE_RULES, find_secrets
from starmart.llm.toxicity import score_toxicity
from starmart.llm.warc import WebArchive
from starmart.llm.weighted_minhash import cluster_near_duplicates
from starmart.llm.word_memo import TOKEN_BYTES, resolve_tokenizer_path
from starmart.operators.joins import lookup_join
from starmart.session import materialize, create_scratch_folder

QUERY_ID_MODULUS = 50


def language_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's main language and mixture, with 20% held out from training."""
    docs = identify_languages(
        read_corpus_table(spark, folder), build_language_model(spark, folder)
    )
    return docs.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "mixture"
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest for the three base rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        read_corpus_table(spark, folder).select("doc_id", "text")
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def vantage_tree_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of those with an id divisible by 50."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return search_index(build_index(embeddings), queries)


def weighted_minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, folder))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.from_file(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    return round_trip(read_corpus_table(spark, folder), vocabulary).select(
        "doc_id",
        (F.length("token_ids") / TOKEN_BYTES).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pivot_embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's link count, component and ``kept`` flag at cosine threshold 0.9."""
    return find_embedding_duplicates(read_corpus_table(spark, folder, "embeddings"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licences, with the position and coverage of each notice."""
    return find_licenses(read_corpus_table(spark, folder)).select(
        "doc_id", "licenses", "notices"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, with 20% of the labels held out from training."""
    docs = score_toxicity(
        read_corpus_table(spark, folder), build_toxicity_model(spark, folder)
    )
    return docs.select("doc_id", is_held_out().alias("held_out"), "score", "predicted")


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return packing_manifest(
        read_corpus_table(spark, folder), resolve_tokenizer_path("word_bpe_49k.json")
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files and read them back, resolving revisits to their responses."""
    archive = WebArchive(spark, create_scratch_folder(spark, "web_archive").path)
    archive.write(read_corpus_table(spark, folder, "pages"))
    metadata = archive.read().select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
    records = materialize(metadata, "records")
    responses = records.filter(F.col("record_type") == "response")
    revisits = records.filter(F.col("record_type") == "revisit").drop("payload_bytes")
    payload_sizes = responses.select("payload_digest", "payload_bytes").distinct()
    return responses.unionByName(
        lookup_join(revisits, payload_sizes, "payload_digest", "left")
    )
