from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.arrays import mix64
from starmart.llm.shingle_weights import map_weighted_texts
from starmart.llm.weighted_minhash import (
    MinHashConfig,
    consistent_weighted_samples,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.samples import (
    replace_random_words,
    generate_text,
    find_connected_components,
)
from tests.support import assert_rows, create_df

SCHEMA = "doc_id long, text string"


def brute_force_clusters(texts: list[str]) -> list[int]:
    def count_shingles(text: str) -> Counter:
        tokens = re.findall(r"[^\W_]+", text.lower())
        return Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens
        )

    counts_by_text = {text: count_shingles(text) for text in texts}
    doc_frequencies = Counter(
        shingle for counts in counts_by_text.values() for shingle in counts
    )
    vectors = {
        text: Counter(
            {
                shingle: (1 + math.log(count))
                * (2 - math.log(doc_frequencies[shingle], len(counts_by_text)))
                for shingle, count in counts.items()
            }
        )
        for text, counts in counts_by_text.items()
    }

    def is_similar(left: Counter, right: Counter) -> bool:
        return bool(left) and (left & right).total() >= 0.8 * (left | right).total()

    adjacency = [
        [a == b or is_similar(vectors[a], vectors[b]) for a in texts] for b in texts
    ]
    return find_connected_components(np.array(adjacency))


@pytest.fixture(scope="module")
def corpus() -> list[str]:
    original = generate_text(150, 1)
    shared_prefix = generate_text(70, 2)
    edit_chain = [generate_text(200, 3)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], 3 + step % 3, step))
    return [
        *[replace_random_words(original, seed % 5, seed) for seed in range(40)],
        *[f"{shared_prefix} {generate_text(seed, seed + 50)}" for seed in range(1, 16)],
        *edit_chain,
        *[generate_text(80, seed) for seed in range(100, 110)],
        *[
            "so " * 300,
            "so " * 330,
            "so " * 9,
            "Short one.",
            "short ONE",
            "short two",
            "?!",
            "!?",
        ],
    ]


@pytest.mark.parametrize(
    "how",
    [
        MinHashConfig(),
        MinHashConfig(bands=10, band_samples=1, block_bytes=9000, tile_shingles=1500),
    ],
)
def test_clusters_match_brute_force(spread_spark, corpus, how):
    expected = brute_force_clusters(corpus)
    assert 25 < len(set(expected)) < len(set(corpus)) - 25
    actual_df = cluster_near_duplicates(
        create_df(spread_spark, enumerate(corpus), SCHEMA), how=how
    )
    assert_rows(
        actual_df,
        [
            (doc_id, cluster_id, doc_id == cluster_id)
            for doc_id, cluster_id in enumerate(expected)
        ],
    )


@pytest.mark.parametrize("max_fan", [3, 6, 100])
def test_document_frequencies_are_exact_for_any_fan_out(spark, max_fan):
    texts = [generate_text(60, seed, "ab") for seed in range(80)]
    rows = [(text.encode(), text) for text in texts * 2]
    actual_df = map_weighted_texts(
        create_df(spark, rows, "fingerprint binary, text string"),
        distinct_texts=len(texts),
        distinct_bytes=sum(map(len, texts)),
        width=1,
        function=lambda block: pa.table({"frequency": block.frequencies}),
        schema="frequency float",
        block_bytes=1500,
        max_fan=max_fan,
    )
    doc_frequencies = Counter(word for text in texts for word in set(text.split()))
    assert_rows(
        actual_df,
        [(float(doc_frequencies[word]),) for word in doc_frequencies.elements()],
    )


def test_sample_match_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    shingles = mix64(np.arange(1, 601, dtype=np.uint64))
    left_weights, right_weights = rng.uniform(0.5, 6, (2, 600))
    overlap = np.minimum(left_weights, right_weights)[50:].sum()
    similarity = overlap / (left_weights.sum() + right_weights[50:].sum() - overlap)
    samples = consistent_weighted_samples(shingles, left_weights, 4000)
    matches = samples == consistent_weighted_samples(
        shingles[50:], right_weights[50:], 4000
    )
    assert matches.mean() == pytest.approx(similarity, abs=0.025)


def test_long_texts_are_compared_without_truncation(spark):
    shared_prefix = generate_text(30_000, 1)
    text_a, text_b = (
        f"{shared_prefix} {generate_text(30_000, seed)}" for seed in (2, 3)
    )
    docs_df = create_df(
        spark, enumerate([text_a, text_b, replace_random_words(text_a, 100, 4)]), SCHEMA
    )
    assert_rows(
        cluster_near_duplicates(docs_df), [(0, 0, True), (1, 1, True), (2, 0, False)]
    )


def test_keeps_one_row_per_cluster_with_nulls_duplicates_and_column_collisions(spark):
    text = generate_text(200, 1)
    retained_rows = [(1, None), (3, text), (None, "no id"), (3, "the same id")]
    duplicate_rows = [
        (2, ""),
        (3, text),
        (None, "no id"),
        (None, text),
        (4, replace_random_words(text, 1, 2)),
    ]
    extra_values = ("x",) * 4
    schema = f"{SCHEMA}, fingerprint string, row string, key string, class_id string"
    docs_df = create_df(
        spark, [row + extra_values for row in duplicate_rows + retained_rows], schema
    )
    assert_rows(
        drop_near_duplicates(docs_df), [row + extra_values for row in retained_rows]
    )
    assert_rows(
        cluster_near_duplicates(docs_df).select("doc_id", "class_id"),
        [(1, 1), (2, 1), (None, 3), (4, 3), *[(3, 3)] * 3, *[(None, None)] * 2],
    )
