from __future__ import annotations

import inspect
from unittest import mock

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import queries
from starmart.llm.corpus import read_corpus_table
from starmart.session import materialize
from tests.llm.samples import replace_random_words, generate_text
from tests.support import assert_rows, collect_rows, create_df

QUERIES = [
    member
    for _, member in inspect.getmembers(queries, inspect.isfunction)
    if member.__module__ == queries.__name__
]


@pytest.fixture(scope="module")
def empty_corpus(spark, small_folder, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table in ("documents", "labels", "embeddings", "pages"):
        read_corpus_table(spark, small_folder, table).limit(0).write.parquet(
            f"{corpus_dir}/{table}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_affects_only_its_target_rows(spark, medium_folder):
    clean_labels = read_corpus_table(spark, medium_folder, "labels").filter(
        "toxic = 0 AND quality = 1"
    )
    documents = (
        read_corpus_table(spark, medium_folder)
        .join(clean_labels, "doc_id")
        .filter("n_chars > 3000")
    )
    text_a, text_b, text_c = (
        row[1] for row in documents.groupBy("lang").agg(F.min("text")).take(3)
    )
    # The insults and the password are synthetic test data.
    texts = [
        (1, text_a),
        (1, text_a),
        (2, replace_random_words(text_a, 1, 0)),
        (3, f"{text_b} password = letmein99"),
        (4, "the idiot and the moron, stupid worthless scum and trash"),
        (5, "123 !!!"),
        (6, None),
        (7, "это совсем другой язык"),
        (None, f"{text_c}\n" * 100),
    ]
    schema = (
        "doc_id long, text string, n_chars long, lang string, score string, row string"
    )
    rows = [
        (doc_id, text, text and len(text), None, "x", "x") for doc_id, text in texts
    ]
    input_df = docs = create_df(spark, rows, schema)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, medium_folder), name)
        stage_outputs[name] = sorted(docs.collect(), key=lambda row: row.doc_id or 0)
        assert name == "packing" or docs.dtypes == input_df.dtypes

    assert [row.doc_id for row in stage_outputs["language_id"]] == [None, 1, 1, 2, 3, 4]
    assert [row.doc_id for row in stage_outputs["toxicity"]] == [None, 1, 1, 2, 3]
    assert [row.doc_id for row in stage_outputs["near_dedup"]] == [None, 1, 3]
    redacted_row = (3, f"{text_b} [SECRET]", len(text_b) + 9, None, "x", "x")
    assert list(map(tuple, stage_outputs["secret_scan"])) == [
        rows[-1],
        rows[0],
        redacted_row,
    ]
    assert {row.doc_id for row in stage_outputs["packing"]} == {None, 1, 3}


def test_language_filter_drops_unknown_languages_in_known_script(spark, medium_folder):
    # The gibberish and the Polish and Finnish sentences are synthetic test data.
    unknown_texts = [
        generate_text(200, 1),
        "asdf qwer zxcv hjkl sdfg wert xcvb",
        "Wczoraj wieczorem poszlismy nad jezioro i patrzylismy jak slonce zachodzi za lasem",
        "Eilen illalla kävelimme pitkin järven rantaa ja katselimme kuinka aurinko laski",
    ]
    known_df = read_corpus_table(spark, medium_folder).select(
        "text", F.lit(True).alias("known")
    )
    unknown_df = create_df(
        spark, [(text, False) for text in unknown_texts], "text string, known boolean"
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, known_df.union(unknown_df), medium_folder
    )
    assert dict(filtered_df.groupBy("known").count().collect()) == {
        True: known_df.count()
    }


def test_language_filter_uses_one_python_worker_per_task(spark, small_folder, capsys):
    documents = read_corpus_table(spark, small_folder)
    corpus_pipeline.keep_known_languages(spark, documents, small_folder).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_packs_most_documents_and_skips_completed_stages_on_rerun(
    spark, small_folder, tmp_path
):
    packed = corpus_pipeline.run(spark, small_folder, str(tmp_path))
    documents = read_corpus_table(spark, small_folder)
    assert 0.75 < packed.filter("piece = 0").count() / documents.count() < 0.95

    uncallable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    with mock.patch.object(corpus_pipeline, "STAGES", uncallable_stages):
        assert_rows(
            corpus_pipeline.run(spark, small_folder, str(tmp_path)),
            collect_rows(packed),
        )


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_corpus_returns_empty_result(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
