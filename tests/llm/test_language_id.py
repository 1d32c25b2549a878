from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.corpus import read_corpus_table
from starmart.llm.language_id import (
    fit_mixture,
    identify_languages,
    language_fit,
    train_language_model,
)
from starmart.llm.queries import language_mixtures
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows, create_df

# Three synthetic languages that share their vowels.
LANGUAGE_ALPHABETS = {"aa": "aeibcdfg", "bb": "aeiklmnp", "cc": "aeirstvz"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(3000, 1, alphabet), lang)
        for lang, alphabet in LANGUAGE_ALPHABETS.items()
    ]
    rows += [(None, "aa"), ("12 34", "digits"), (generate_text(50, 2), None)]
    return train_language_model(create_df(spark, rows, "text string, lang string"))


def run_language_id(spark, model, *texts):
    docs = create_df(spark, enumerate(texts), "id int, text string")
    return identify_languages(docs, model).orderBy("id").collect()


def test_accuracy_on_held_out_documents(spark, medium_folder):
    documents = read_corpus_table(spark, medium_folder)
    predictions_df = language_mixtures(spark, medium_folder).join(documents, "doc_id")
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    assert predictions_df.filter("held_out").agg(F.avg(is_correct)).first()[0] > 0.98


def test_training_skips_labels_without_alphabetic_text(model):
    assert model.languages == sorted(LANGUAGE_ALPHABETS)


def test_recovers_mixture_proportions(spark, model):
    mixed_text = f"{generate_text(140, 3, LANGUAGE_ALPHABETS['bb'])} {generate_text(60, 4, LANGUAGE_ALPHABETS['cc'])}"
    bilingual, trilingual = run_language_id(
        spark,
        model,
        mixed_text,
        f"{mixed_text} {generate_text(200, 5, LANGUAGE_ALPHABETS['aa'])}",
    )
    assert dict(bilingual.mixture) == pytest.approx({"bb": 0.7, "cc": 0.3}, abs=0.03)
    assert (bilingual.lang_pred, bilingual.score) == (
        "bb",
        pytest.approx(0.7, abs=0.03),
    )
    assert [component.lang for component in trilingual.mixture] == ["aa", "bb", "cc"]


def test_penalty_excludes_single_foreign_word_from_mixture(spark, model):
    [row] = run_language_id(
        spark, model, f"{generate_text(200, 6, LANGUAGE_ALPHABETS['aa'])} ravistez"
    )
    assert [component.lang for component in row.mixture] == ["aa"]


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(60_000, 7, LANGUAGE_ALPHABETS['aa'])} {generate_text(300_000, 8, LANGUAGE_ALPHABETS['cc'])} {'b' * 400_000}"
    [row] = run_language_id(spark, model, text)
    assert dict(row.mixture) == pytest.approx({"cc": 5 / 6, "aa": 1 / 6}, abs=0.01)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = run_language_id(spark, model, None, "", " \n", "12 + 3!", "\u0301🙂")
    assert {(row.lang_pred, row.score, len(row.mixture)) for row in rows} == {
        ("und", 0, 0)
    }


def test_unknown_script_gets_known_label_with_low_confidence(spark, model):
    [row] = run_language_id(spark, model, "это совсем другой язык")
    assert row.lang_pred in LANGUAGE_ALPHABETS and row.score < 0.1


def test_with_fit_matches_standalone_language_fit(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(50, 9, LANGUAGE_ALPHABETS["aa"]),
        generate_text(50, 9),
    ]
    docs = create_df(spark, enumerate(texts), "id int, text string")
    standalone_df = identify_languages(docs, model).withColumn(
        "fit", language_fit(docs, model)
    )
    combined_df = identify_languages(docs, model, with_fit=True)
    assert combined_df.orderBy("id").collect() == standalone_df.orderBy("id").collect()


def test_handles_ties_duplicate_texts_and_column_collisions(spark):
    rows = [("abc", "y", "old"), ("abc", "x", "old")]
    docs = create_df(spark, rows, "text string, lang string, score string")
    predictions_df = identify_languages(docs, train_language_model(docs))
    assert_rows(predictions_df.select("lang_pred", "score"), [("x", 0.5)] * 2)


def test_handles_empty_input(spark, model):
    empty_df = create_df(spark, [], "text string, lang string")
    assert identify_languages(empty_df, model).collect() == []
    assert (
        run_language_id(spark, train_language_model(empty_df), "words")[0].lang_pred
        == "und"
    )


def test_training_rejects_too_many_languages(spark):
    docs = create_df(
        spark, [("a", str(label)) for label in range(3)], "text string, lang string"
    )
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(docs, max_languages=2)


def test_em_matches_grid_search_optimum():
    likelihoods = np.random.default_rng(0).random((200, 2)) ** 4
    max_log_likelihood = max(
        np.log(likelihoods @ [weight, 1 - weight]).sum()
        for weight in np.linspace(0, 1, 1001)
    )
    assert fit_mixture(likelihoods)[1] == pytest.approx(max_log_likelihood, abs=0.05)
