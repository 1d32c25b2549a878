from __future__ import annotations

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.links import smallest_linked
from starmart.llm.tasks import sanitize_text
from starmart.llm.word_memo import WordTokenCache
from starmart.llm.words import LETTERS_AND_DIGITS, TokenizedTexts
from starmart.operators.components import connected_components
from tests.llm.samples import find_connected_components
from tests.support import assert_rows, create_df


@settings(deadline=None)
@given(st.lists(st.text()))
def test_word_spans_match_regex(texts):
    tokenized = TokenizedTexts(texts)
    for i, text in enumerate(texts):
        word_slice = slice(*tokenized.offsets[i : i + 2])
        text_start = tokenized.text_starts[i]
        spans = zip(
            tokenized.starts[word_slice] - text_start,
            tokenized.ends[word_slice] - text_start,
            strict=True,
        )
        assert list(spans) == [
            m.span() for m in regex.finditer(f"{LETTERS_AND_DIGITS}+", text)
        ]


def test_word_hash_ignores_position_and_case():
    hashes = TokenizedTexts(
        ["Élan " + "x" * 300_000 + " élan", "pad " * 40_000 + "ÉLAN élans"]
    ).hashes()
    assert hashes[0] == hashes[2] == hashes[-2] != hashes[-1]
    assert TokenizedTexts(["élans"]).stem_hashes([1])[0, 0] == hashes[0]


def test_cache_eviction_does_not_change_results():
    cache = WordTokenCache(
        lambda misses: [word.upper().encode() for word in misses], capacity=2
    )
    for text in ("a b c d", "d e a", "f g h a"):
        assert cache.encode(pa.array([text.split(), []])).to_pylist() == [
            text.upper().replace(" ", "").encode(),
            b"",
        ]


def test_sanitize_text_replaces_invalid_utf8(spark):
    # Synthetic text, deliberately corrupted for this test.
    corrupt_df = create_df(spark, [(b"a\xffb",)], "text binary")
    assert_rows(corrupt_df.select(sanitize_text("text")), [("a\ufffdb",)])


def test_small_graphs_are_merged_per_partition_then_globally(spark):
    # Four partitions, each with one triangle that shares a node with the next.
    edges = spark.range(4, numPartitions=4).selectExpr(
        "stack(3, 2 * id, 2 * id + 1, 2 * id + 1, 2 * id + 2, 2 * id, 2 * id + 2) AS (a, b)"
    )
    with mock.patch(
        "starmart.llm.links.connected_components", wraps=connected_components
    ) as spy:
        assert_rows(smallest_linked(edges), [(node, 0) for node in range(9)])
    assert [call.args[0].count() for call in spy.call_args_list] == [8]


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_components_are_independent_of_partitioning(spark, links_per_task):
    edges = np.random.default_rng(0).integers(60, size=(45, 2))
    edges = edges[edges[:, 0] != edges[:, 1]]
    adjacency = np.zeros((60, 60), bool)
    adjacency[*edges.T] = True
    component_ids = find_connected_components(adjacency | adjacency.T)
    components_df = smallest_linked(
        create_df(spark, edges.tolist(), "a long, b long"), links_per_task
    )
    assert_rows(
        components_df,
        [(node, component_ids[node]) for node in set(edges.ravel().tolist())],
    )
