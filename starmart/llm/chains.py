"""Ordered chaining of word matches between a text and a template, with gap penalties."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from starmart.llm.patience import Pair

# Costs are measured in aligned words. An insertion's cost approaches CLAUSE_COST as it gets longer,
# so two more matched template words offset any clause inserted within a sentence.
CLAUSE_COST = 2.0
HALF_COST_WORDS = 3
SENTENCE_END_COST = 1.0
# Skipping words that occur in the template costs extra, which keeps repeated occurrences separate.
SKIPPED_HIT_COST = 0.25


class Hits(NamedTuple):
    """Hashes, positions and sentence indices of a text's words that also occur in a template."""

    words: np.ndarray
    places: np.ndarray
    sentences: np.ndarray

    def gap_costs(self, left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
        """Return the gap penalties between the hits at indices ``left`` and ``right``."""
        gap_lengths = self.places[right] - self.places[left] - 1
        return (
            CLAUSE_COST * gap_lengths / (gap_lengths + HALF_COST_WORDS)
            + SENTENCE_END_COST
            * (self.sentences[right] - self.sentences[left])
            * (gap_lengths > 0)
            + SKIPPED_HIT_COST * (right - left - 1)
        )


def max_chain_span(template_length: int) -> int:
    """Return the most hits a chain can span before its gap costs exceed a full match's score."""
    return template_length + int(template_length / SKIPPED_HIT_COST)


def find_best_chains(hits: Hits, template: Sequence[int]) -> Iterator[list[Pair]]:
    """Yield disjoint chains of (hit, template position), ranked by word count minus gap costs."""
    template_length = len(template)
    hit_indices = np.arange(len(hits.words))
    word_positions: dict[int, list[int]] = {}
    for pos, word in enumerate(template):
        word_positions.setdefault(word, []).append(pos)

    # For each hit in the lookback window and each template position, track the best chain that ends
    # at that hit and before that position. The rows form a ring buffer.
    window = min(max_chain_span(template_length), len(hit_indices))
    scores = np.zeros((window, template_length + 1))
    ends = np.zeros((window, template_length + 1), int)
    backpointers: dict[Pair, Pair | None] = {}
    ranking = []
    for hit, word in enumerate(hits.words.tolist()):
        prev_hits = hit_indices[max(hit - window, 0) : hit][::-1]
        gains = scores[
            prev_hits[:, None] % window, word_positions[word]
        ].T - hits.gap_costs(prev_hits, hit)
        candidates = []
        for pos, gain in zip(word_positions[word], gains, strict=True):
            score, backpointers[hit, pos] = 1.0, None
            if hit and gain[offset := int(gain.argmax())] > 0:
                prev_hit = hit - 1 - offset
                score, backpointers[hit, pos] = 1 + gain[offset], (
                    prev_hit,
                    ends[prev_hit % window, pos],
                )
            candidates.append((score, pos))
            ranking.append((-score, hit, pos))
        scores[hit % window] = best_score = 0
        for score, pos in candidates:
            if score > best_score:
                scores[hit % window, pos + 1 :] = best_score = score
                ends[hit % window, pos + 1 :] = pos

    visited: set[Pair] = set()
    for _, *end_pair in sorted(ranking):
        chain, pair = [], tuple(end_pair)
        while pair and pair not in visited:
            visited.add(pair)
            chain.append(pair)
            pair = backpointers[pair]
        if chain:
            yield chain[::-1]
