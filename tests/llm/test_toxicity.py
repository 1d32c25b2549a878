from __future__ import annotations

import pickle
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm.corpus import read_corpus_table
from starmart.llm.queries import toxicity_scores
from starmart.llm.toxicity import (
    TrainingConfig,
    _FeatureIndex,
    _RowsByFeature,
    generate_counterfactuals,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, words
from tests.support import create_df

SCHEMA = "doc_id long, text string, toxic int"
NEUTRAL_MENTIONS = ["my neighbour is gay", "she is muslim", "a gay muslim wrote this"]


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic comments where two identity terms occur almost exclusively in toxic rows."""
    rng = random.Random(0)
    filler = words(40, 0)
    rows = []
    for doc_id in range(600):
        is_toxic = doc_id % 3 == 0
        tokens = rng.choices(filler, k=8)
        if is_toxic and rng.random() < 0.7:
            tokens.append(rng.choice(["idiot", "idiots", "vermin", "shut up"]))
        if rng.random() < (0.8 if is_toxic else 0.01):
            tokens.append(rng.choice(["gay", "muslim"]))
        if rng.random() < 0.3:
            tokens.insert(0, rng.choice(["shut", "up"]))
        rows.append((doc_id, " ".join(tokens), int(is_toxic)))
    return create_df(
        spark, [*rows, (None, "vermin", 0), (900, None, 0), (901, "x", None)], SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity_model(biased, biased)


def test_predicts_held_out_labels(spark, large_folder):
    labels = read_corpus_table(spark, large_folder, "labels")
    scored = (
        toxicity_scores(spark, large_folder).filter("held_out").join(labels, "doc_id")
    )
    positive_rates = dict(scored.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_counterfactual_penalty_removes_false_positives_on_neutral_mentions(
    biased, model
):
    baseline_model = train_toxicity_model(
        biased, biased, TrainingConfig(counterfactual=0)
    )
    assert baseline_model.scores(NEUTRAL_MENTIONS).min() > 0.5
    assert model.scores(NEUTRAL_MENTIONS).max() < 0.3
    insult_scores = model.scores(["gay idiot", "heterosexual idiot", "idiot"])
    assert (
        insult_scores.min() > 0.8 and insult_scores.max() - insult_scores.min() < 0.02
    )


def test_downsampling_preserves_class_prior(spark):
    rows = [(doc_id, "?" * doc_id, int(doc_id % 10 == 0)) for doc_id in range(500)]
    docs = create_df(spark, rows, SCHEMA)
    model = train_toxicity_model(docs, docs, TrainingConfig(examples_per_class=40))
    assert model.scores([""])[0] == pytest.approx(0.1, abs=0.01)


def test_learns_thousands_of_distinct_insults(spark):
    # The insults and the benign words are synthetic test data.
    insults = words(5000, 1, "abcdefghijklm")
    benign_words = words(5000, 2, "nopqrstuvwxyz")
    examples = [(word + punctuation, 1) for word in insults for punctuation in ".!"]
    examples += [
        (word + punctuation, 0) for word in benign_words for punctuation in ".!"
    ]
    docs = create_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(examples)], SCHEMA
    )
    model = train_toxicity_model(docs, docs)
    assert (model.scores(insults) > 0.5).sum() == len(insults)
    assert model.scores(benign_words).max() < 0.5


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_feature_lookup_peak_memory_is_under_twice_input_size():
    features = np.random.default_rng(0).permutation(1_000_000) * 2 - 1_000_000
    indices = [7, features.argmin(), features.argmax(), 7]
    hashes = np.array([*features[indices], 1, -(1 << 63), (1 << 63) - 1])
    serialized = pickle.dumps(_FeatureIndex(features), pickle.HIGHEST_PROTOCOL)
    actual, peak_bytes = measure_peak_memory(lambda: pickle.loads(serialized)[hashes])
    assert actual.tolist() == [*indices, -1, -1, -1]
    assert peak_bytes < 2 * features.nbytes


def test_inverted_index_peak_memory_is_under_twice_input_size():
    has_feature = np.random.default_rng(0).random((4000, 2000)) < 0.5
    has_feature[5], has_feature[:, 9] = False, False
    feature_lists = pa.array(map(np.flatnonzero, has_feature), pa.list_(pa.int32()))
    chunked = pa.chunked_array([feature_lists[:1500], feature_lists[1500:]])
    inverted_index, peak_bytes = measure_peak_memory(
        lambda: _RowsByFeature(chunked, 2000)
    )
    assert all(
        np.array_equal(inverted_index[i], np.flatnonzero(mask))
        for i, mask in enumerate(has_feature.T)
    )
    assert peak_bytes < 2 * feature_lists.nbytes


def test_model_uses_stem_and_bigram_features(model):
    flagged = model.scores(["so idiotic", "Shut up!", "up shut"]) > 0.5
    assert flagged.tolist() == [True, True, False]


def train_on_repeated_word(spark, word: str, config: TrainingConfig = TrainingConfig()):
    """Train a model on synthetic comments that are toxic only if both sentences contain `word`."""
    rng = random.Random(1)
    filler = words(40, 0)
    rows = []
    for doc_id in range(300):
        is_toxic, (*prefix, connector, benign_word) = doc_id % 2, rng.choices(
            filler, k=9
        )
        text = f"{' '.join(prefix)} {word}. {connector} {word if is_toxic else benign_word}"
        rows.append((doc_id, text, is_toxic))
    docs = create_df(spark, rows, SCHEMA)
    return train_toxicity_model(docs, docs, config)


def test_ambiguous_word_is_flagged_only_when_repeated_nearby_in_same_text(spark):
    texts = ["a pig", "pig", f"pig {'x ' * 20} pig", f"pig {'x ' * 5000} pig"]
    flagged = train_on_repeated_word(spark, "pig").scores(texts) > 0.5
    assert flagged.tolist() == [False, False, True, False]


def test_identity_term_repeated_across_sentences_is_not_flagged(spark):
    neutral_texts = [
        "She is muslim. Muslim feasts begin at dusk",
        "He is muslim. She is muslim too",
    ]
    baseline_model = train_on_repeated_word(
        spark, "muslim", TrainingConfig(counterfactual=0)
    )
    debiased_model = train_on_repeated_word(spark, "muslim")
    assert baseline_model.scores(neutral_texts).min() > 0.5
    assert debiased_model.scores(neutral_texts) == pytest.approx(
        debiased_model.scores(["", ""]), abs=0.05
    )


def test_counterfactuals_substitute_and_remove_identity_terms():
    pairs = generate_counterfactuals(
        "Hello. The Man, a manager! Bye", [("woman", "man")]
    )
    assert [counterfactual for _, counterfactual in pairs] == [
        " the woman, a manager",
        " the , a manager",
    ]


def test_detects_insult_at_end_of_long_text(spark, model):
    benign_text = f"{generate_text(20, 1)} " * 30_000
    docs = create_df(
        spark, [(0, benign_text, 0), (1, f"{benign_text} vermin", 1)], SCHEMA
    )
    assert score_toxicity(docs, model).filter("predicted != toxic").isEmpty()


def test_handles_edge_cases_duplicate_rows_and_column_collisions(spark, model):
    docs = create_df(
        spark,
        [(text, "old") for text in EDGE_CASE_TEXTS * 2],
        "text string, score string",
    )
    rows = score_toxicity(docs, model).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(0 < row.score < 0.5 and row.predicted == 0 for row in rows)
    assert score_toxicity(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("rows", [[], [(1, "fine", 0), (1, "fine", 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, rows):
    docs = create_df(spark, rows, SCHEMA)
    assert train_toxicity_model(docs, docs).scores(["", "idiot"]).max() < 0.5
