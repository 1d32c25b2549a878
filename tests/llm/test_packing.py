from __future__ import annotations

import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.bin_packing import (
    BinGroup,
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from starmart.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from starmart.llm.queries import sequence_packing
from starmart.llm.word_memo import TOKEN_BYTES, TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows, create_df

CAPACITY = 30
SCHEMA = "doc_id long, text string"


@cache
def fewest_bins(sizes: tuple[int, ...], rooms: tuple[int, ...] = ()) -> int:
    if not sizes:
        return len(rooms)
    next_states = [(*rooms, CAPACITY - sizes[0])] + [
        (*rooms[:i], free_space - sizes[0], *rooms[i + 1 :])
        for i, free_space in enumerate(rooms)
        if free_space >= sizes[0]
    ]
    return min(fewest_bins(sizes[1:], tuple(sorted(state))) for state in next_states)


def expand_bins(plan: list[BinGroup]) -> list[list[int]]:
    patterns = [
        [size for size, count in group.contents for _ in range(count)] for group in plan
    ]
    return [
        pattern
        for pattern, group in zip(patterns, plan, strict=True)
        for _ in range(group.count)
    ]


def assert_contiguous(pieces: list, capacity: int) -> int:
    """Assert that pieces are packed contiguously within capacity and return the sequence count."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.integers(1, CAPACITY), max_size=9)
    | st.lists(st.integers(6, 16), max_size=9)
)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed, remaining_counts = reduce_by_dominance(Counter(sizes), CAPACITY)
    bins = expand_bins(fixed)
    remaining_sizes = list(Counter(remaining_counts).elements())
    assert sorted(sum(bins, remaining_sizes)) == sorted(sizes)
    assert all(sum(contents) <= CAPACITY for contents in bins)
    assert len(bins) + fewest_bins(tuple(remaining_sizes)) == fewest_bins(tuple(sizes))


def test_dominance_reduction_packs_singles_pairs_and_triples():
    fixed, remaining_counts = reduce_by_dominance(
        {100: 1, 70: 2, 30: 2, 50: 1, 29: 1, 20: 1}, 100
    )
    assert (expand_bins(fixed), remaining_counts) == (
        [[100], [70, 30], [70, 30], [50, 29, 20]],
        {},
    )


@given(st.lists(st.integers(1, CAPACITY), max_size=60))
def test_bulk_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= CAPACITY), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    plan = best_fit_decreasing(Counter(sizes), CAPACITY)
    assert sorted(map(sum, expand_bins(plan))) == sorted(loads)


def test_plan_stays_small_for_billions_of_pieces():
    counts = {size: 10**10 // (size + 50) for size in range(1, 2049)}
    plan = plan_bins(counts, 2048)
    lower_bound = sum(size * count for size, count in counts.items()) / 2048
    assert sum(len(group.contents) for group in plan) < 50_000
    assert sum(group.count for group in plan) < 1.001 * lower_bound


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, file):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(30_000, 1)]),
        (None, "x"),
        (0, "x"),
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(file))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_ID_DTYPE,
        )
        for piece_index, start in enumerate(range(0, len(ids), 64)):
            piece_tokens = ids[start : start + 64]
            expected.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    docs = create_df(
        spark, [(*row, 1, 1) for row in rows], f"{SCHEMA}, piece int, key int"
    )
    assert_rows(
        tokenize_into_pieces(docs, resolve_tokenizer_path(file), capacity=64), expected
    )


def test_word_level_fast_paths_preserve_token_ids(spark):
    rng = random.Random(0)
    path = resolve_tokenizer_path("word_bpe_49k.json")
    fragments = [*"aAjJsS.,'1 \nÉé<", " ", " The", "\u030c", "\u00a0", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    expected = [
        np.array([*encoding.ids, 0], TOKEN_ID_DTYPE).tobytes() for encoding in encodings
    ]
    pieces = tokenize_into_pieces(create_df(spark, enumerate(texts), SCHEMA), path)
    assert_rows(pieces.select("doc_id", "token_ids"), enumerate(expected))


def test_handles_skewed_lengths_duplicate_rows_and_column_collisions(spread_spark):
    lengths = [7] * 200 + [3] * 200 + [10] * 30 + [4, 6] * 5
    schema = "length int, offset string, rank string, row string"
    pieces = create_df(
        spread_spark, [(length, "x", None, "x") for length in lengths], schema
    )
    packed = pack_pieces(pieces, capacity=10, pieces_per_task=16).collect()
    assert sorted(piece.length for piece in packed) == sorted(lengths)
    assert assert_contiguous(packed, 10) == 235


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(create_df(spark, [(length,)], "length int"), capacity=10)


def test_sequences_are_assembled_from_their_pieces(spark):
    docs = create_df(
        spark, [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(30)], SCHEMA
    )
    packed = pack_pieces(
        tokenize_into_pieces(docs, resolve_tokenizer_path("word_bpe_49k.json"), 32), 32
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert piece.offset in sequence.offsets
        assert sequence.token_ids[piece.offset * TOKEN_BYTES :].startswith(
            piece.token_ids
        )


def test_corpus_packing_is_near_optimal(spark, medium_folder):
    pieces = sequence_packing(spark, medium_folder).collect()
    lower_bound = math.ceil(sum(piece.length for piece in pieces) / 2048)
    assert assert_contiguous(pieces, 2048) <= lower_bound + 1
