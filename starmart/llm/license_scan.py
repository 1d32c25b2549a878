"""Detect licence notices in documents by word-level alignment with templates.

Few words are unique in a long document, and none are in a repeated notice. Each template is
therefore searched for around every occurrence of its seed words, which cover more of the template
than a notice may omit. Each chain found there defines a span, of any length, for patience
alignment.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import offsets_to_row_indices
from starmart.llm.chains import Hits, find_best_chains, max_chain_span
from starmart.llm.license_templates import TEMPLATES, LicenseTemplate
from starmart.llm.patience import Pair, align
from starmart.llm.tasks import map_chunks, sanitize_text
from starmart.llm.words import TokenizedTexts

# Gap cost allowed per aligned word, excluding the first two, since two words may match by chance.
GAP_ALLOWANCE = 2 / 3
_SENTENCE_END_PATTERN = regex.compile(
    r"(?i)[.!?](?<!\b(?:\p{L}|inc|ltd|co|corp|etc)\.)\s|\n[^\S\n]*\n"
)
_NOTICE_FIELDS = {
    "license": pa.string(),
    "coverage": pa.float64(),
    "start": pa.int64(),
    "end": pa.int64(),
}


class _Match(NamedTuple):
    merit: float
    license: str
    coverage: float
    places: list[int]


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Add ``notices``, in text order, and their sorted, distinct ``licenses``.

    Each notice has a ``license``, a ``coverage`` (the fraction of template words aligned), and a
    ``start`` and exclusive ``end`` in code points. Case, punctuation and line breaks are ignored,
    except that insertions cost more when they cross a sentence boundary. When notices share a word,
    the highest-scoring one is kept (aligned words minus missing words and gap costs); ties go to
    the licence that sorts first. A null or empty text has no notices. Texts are never truncated,
    duplicate rows are preserved, existing output columns are overwritten, and empty input gives
    empty output. There is no shuffle.
    """
    hashed_templates = [_HashedTemplate(template) for template in templates]
    notices = map_chunks(
        docs.sparkSession,
        sanitize_text(text_col),
        lambda texts: _scan_texts(texts.to_pylist(), hashed_templates, min_coverage),
        "array<struct<license: string, coverage: double, start: long, end: long>>",
    )
    licenses = F.sort_array(F.array_distinct(notices["license"]))
    return docs.withColumns({"licenses": licenses, "notices": notices})


class _HashedTemplate:
    """A licence template represented as word hashes."""

    def __init__(self, template: LicenseTemplate) -> None:
        self.license = template.license
        self.words = TokenizedTexts([template.text]).hashes().tolist()
        self.keys = TokenizedTexts([template.key_words]).hashes().tolist()
        if not self.words or not set(self.keys) <= set(self.words):
            raise ValueError(
                f"{template.license} needs a text that has all its key words"
            )
        self.distinct, self.uses = np.unique(
            np.array(self.words, np.uint64), return_counts=True
        )

    def needed(self, min_coverage: float) -> int:
        """Return the minimum number of aligned words required to reach ``min_coverage``."""
        template_length = len(self.words)
        return 1 + sum(
            count / template_length < min_coverage
            for count in range(1, template_length + 1)
        )

    def candidates(
        self, word_counts: dict[int, np.ndarray], min_words: int
    ) -> np.ndarray:
        """Return the indices of passages with all keywords and at least ``min_words`` matches.

        ``word_counts`` maps each word hash to its count in each passage.
        """
        overlap = sum(
            np.minimum(word_counts[word], count)
            for word, count in Counter(self.words).items()
        )
        return np.flatnonzero(
            np.all([overlap >= min_words, *map(word_counts.get, self.keys)], axis=0)
        )

    def matches(
        self, hashes: np.ndarray, sentence_ids: np.ndarray, min_words: int
    ) -> Iterator[_Match]:
        """Yield the matches in one text that align at least ``min_words`` words."""
        for positions in self._near_seeds(hashes, min_words):
            hits = Hits(hashes[positions], positions, sentence_ids[positions])
            for chain in find_best_chains(hits, self.words):
                if len(chain) >= min_words:
                    first, last = chain[0][0], chain[-1][0]
                    pairs = align(hits.words[first : last + 1].tolist(), self.words)
                    aligned = [(first + hit, pos) for hit, pos in pairs]
                    # Without unique words, patience alignment has no anchor and the chain is better.
                    candidates = [
                        self._match(hits, alignment, min_words)
                        for alignment in (aligned, chain)
                    ]
                    if best := max(
                        filter(None, candidates), key=lambda m: m.merit, default=None
                    ):
                        yield best

    def _near_seeds(self, hashes: np.ndarray, min_words: int) -> Iterator[np.ndarray]:
        """Yield text positions of template words, in windows covering every chain through a seed."""
        positions = np.flatnonzero(np.isin(hashes, self.distinct))
        codes = np.searchsorted(self.distinct, hashes[positions])
        rarest_first = np.argsort(
            np.bincount(codes, minlength=len(self.uses)) / self.uses, kind="stable"
        )
        max_missing = len(self.words) - min_words
        span = max_chain_span(len(self.words))
        num_seed_words = (
            np.searchsorted(
                np.cumsum(self.uses[rarest_first]), max_missing, side="right"
            )
            + 1
        )
        seeds = np.flatnonzero(np.isin(codes, rarest_first[:num_seed_words]))
        window_bounds = np.array([seeds - span, seeds + span + 1])
        window_counts = {
            word: np.diff(
                np.searchsorted(np.flatnonzero(codes == code), window_bounds), axis=0
            )[0]
            for code, word in enumerate(self.distinct.tolist())
        }
        if len(seeds := seeds[self.candidates(window_counts, min_words)]):
            for run in np.split(seeds, np.flatnonzero(np.diff(seeds) > 2 * span) + 1):
                yield positions[max(run[0] - span, 0) : run[-1] + span + 1]

    def _match(self, hits: Hits, pairs: list[Pair], min_words: int) -> _Match | None:
        if len(pairs) < min_words or not {self.words[pos] for _, pos in pairs} >= set(
            self.keys
        ):
            return None
        hit_indices = np.array([hit for hit, _ in pairs])
        template_length = len(self.words)
        gap_cost = hits.gap_costs(hit_indices[:-1], hit_indices[1:]).sum()
        if gap_cost > GAP_ALLOWANCE * max(len(pairs) - 2, 0):
            return None
        score = 2 * len(pairs) - template_length - gap_cost
        return _Match(
            score,
            self.license,
            len(pairs) / template_length,
            hits.places[hit_indices].tolist(),
        )


def _scan_texts(
    texts: list[str], templates: Sequence[_HashedTemplate], min_coverage: float
) -> pa.Array:
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    word_counts = _count_words(
        hashes,
        words.offsets,
        {word for template in templates for word in template.words},
    )
    candidates_by_row: dict[int, list[tuple[_HashedTemplate, int]]] = {}
    for template in templates:
        min_words = template.needed(min_coverage)
        for row in template.candidates(word_counts, min_words).tolist():
            candidates_by_row.setdefault(row, []).append((template, min_words))

    notices = [[] for _ in texts]
    for row, candidates in candidates_by_row.items():
        word_slice, text_start = (
            slice(*words.offsets[row : row + 2]),
            words.text_starts[row],
        )
        starts = words.starts[word_slice] - text_start
        ends = words.ends[word_slice] - text_start
        sentence_ends = [
            boundary.start() for boundary in _SENTENCE_END_PATTERN.finditer(texts[row])
        ]
        sentence_ids, matched_positions = np.searchsorted(sentence_ends, starts), set()
        matches = [
            match
            for template, min_words in candidates
            for match in template.matches(hashes[word_slice], sentence_ids, min_words)
        ]
        for _, license_id, coverage, positions in sorted(
            matches, key=lambda m: (-m.merit, m.license)
        ):
            if matched_positions.isdisjoint(positions):
                matched_positions.update(positions)
                notices[row].append(
                    (license_id, coverage, starts[positions[0]], ends[positions[-1]])
                )
        notices[row].sort(key=lambda notice: notice[2])
    return pa.array(notices, pa.list_(pa.struct(_NOTICE_FIELDS)))


def _count_words(
    hashes: np.ndarray, offsets: np.ndarray, vocabulary: set[int]
) -> dict[int, np.ndarray]:
    """Count the occurrences of each ``vocabulary`` word in each text."""
    vocab_hashes = list(vocabulary)
    num_texts = len(offsets) - 1
    codes = pd.Index(np.array(vocab_hashes, np.uint64)).get_indexer(hashes)
    flat_indices = (codes * num_texts + offsets_to_row_indices(offsets))[codes >= 0]
    counts = np.bincount(flat_indices, minlength=len(vocab_hashes) * num_texts).reshape(
        len(vocab_hashes), num_texts
    )
    return dict(zip(vocab_hashes, counts, strict=True))
