"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache, lru_cache

import numpy as np
import regex

from starmart.llm.arrays import mix64, lengths_to_offsets, chunk_slices

LETTERS = r"[\p{L}\p{M}]"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"
HASH_BASE = 0x9E3779B97F4A7C15
_CHUNK_SIZE = 1 << 16


class TokenizedTexts:
    """A batch of texts split into lowercase words, each a maximal run of ``alphabet`` characters.

    ``points`` holds the concatenated code points of all texts, with separators replaced by 0.
    Word ``i`` is ``points[starts[i]:ends[i]]``. Text ``t`` starts at ``text_starts[t]`` and contains
    the words from ``offsets[t]`` to ``offsets[t + 1]`` (exclusive).
    """

    def __init__(
        self, texts: Sequence[str], alphabet: str = LETTERS_AND_DIGITS
    ) -> None:
        utf32_bytes = " ".join(["", *texts, ""]).encode("utf-32-le")
        self.points = _lowercase_table(alphabet)[np.frombuffer(utf32_bytes, np.uint32)]
        boundaries = np.flatnonzero(np.diff(self.points != 0)) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.stem_hashes([0])[0]

    def stem_hashes(self, suffix_lengths: Sequence[int]) -> np.ndarray:
        """For each suffix length, hash every word with that many trailing characters removed."""
        hashes = np.empty((len(suffix_lengths), len(self.starts)), np.uint64)
        for chunk in chunk_slices(self.starts, _CHUNK_SIZE):
            offset = self.starts[chunk.start]
            starts = self.starts[chunk] - offset
            ends = self.ends[chunk] - offset
            size = int(ends[-1])
            powers, inverses = _hash_powers(max(size, 2 * _CHUNK_SIZE))
            prefix_sums = np.zeros(size + 1, np.uint64)
            np.cumsum(
                self.points[offset : offset + size] * powers[:size], out=prefix_sums[1:]
            )
            stem_ends = np.maximum(starts, ends - np.array(suffix_lengths)[:, None])
            hashes[:, chunk] = mix64(
                (prefix_sums[stem_ends] - prefix_sums[starts]) * inverses[starts]
            )
        return hashes


@cache
def _lowercase_table(alphabet: str) -> np.ndarray:
    """Build a lookup table mapping each code point to lowercase, or to 0 if not in ``alphabet``."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.zeros_like(code_points)
    for match in regex.finditer(f"{alphabet}+", characters):
        table[match.start() : match.end()] = code_points[match.start() : match.end()]
    for upper_char in regex.findall(r"[\p{Lu}\p{Lt}]", characters):
        table[ord(upper_char)] = ord(upper_char.lower()[0])
    return table


@lru_cache(maxsize=2)
def _hash_powers(size: int) -> tuple[np.ndarray, ...]:
    """Return the powers of the hash base and of its modular inverse, modulo 2^64."""
    bases = HASH_BASE, pow(HASH_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.full(size, base, np.uint64)) for base in bases)
