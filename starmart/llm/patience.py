"""Aligns two word sequences with the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the (text, template) positions of matching words, ascending on both sides.

    Words that occur exactly once on each side are anchors, and their longest common subsequence is
    kept. The gaps between them are aligned in the same way, since a word that is repeated overall
    may be unique within a gap. The common prefix and suffix of a gap always match.
    """
    pairs: list[Pair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_gap, template_gap = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                text_gap
                and template_gap
                and text[text_gap[end]] == template[template_gap[end]]
            ):
                pairs.append((text_gap[end], template_gap[end]))
                text_gap = text_gap[rest]
                template_gap = template_gap[rest]
        if not text_gap or not template_gap:
            continue
        text_positions, template_positions = _unique_word_positions(
            text, text_gap
        ), _unique_word_positions(template, template_gap)
        common = [
            (pos, template_positions[word])
            for word, pos in text_positions.items()
            if word in template_positions
        ]
        if anchors := longest_increasing_subsequence(common):
            pairs += anchors
            bounds = [
                (text_gap.start - 1, template_gap.start - 1),
                *anchors,
                (text_gap.stop, template_gap.stop),
            ]
            gaps += [
                (range(a + 1, b), range(c + 1, d))
                for (a, c), (b, d) in pairwise(bounds)
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    top_nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        node = pair, top_nodes[pile - 1] if pile else None
        pile_tops[pile : pile + 1], top_nodes[pile : pile + 1] = [pair[1]], [node]
    longest = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        longest.append(pair)
    return longest[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], span: range
) -> dict[Hashable, int]:
    """Map each word that occurs exactly once in ``span`` to its position, in position order."""
    positions: dict[Hashable, int] = {}
    for pos in span:
        positions[words[pos]] = -1 if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos >= 0}
