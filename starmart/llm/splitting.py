"""Split texts with a tokenizer's regex, following the Unicode tables that tokenizers use.

The ``regex`` module adopts new Unicode releases sooner than tiktoken and tokenizers. A letter or
digit that only ``regex`` recognises would extend a word where those libraries end it, changing the
token IDs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import regex
from tokenizers import Regex
from tokenizers.normalizers import Replace

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_MAX_CODE_POINT = 0x10FFFF
_FIRST_UNASSIGNED = 0x378


class RegexSplitter:
    """Finds the matches of a split pattern, which must not contain capturing groups."""

    def __init__(self, pattern: str) -> None:
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError(
                "The split pattern must not capture; write its groups as (?:...)"
            )

    def split(self, texts: Sequence[str]) -> list[list[str]]:
        """Split each text, treating characters unknown to tokenizers as unassigned code points."""
        replacements = dict.fromkeys(
            map(ord, _find_unsupported_chars("".join(texts))), _MAX_CODE_POINT
        )
        if not replacements:
            return list(map(self._pattern.findall, texts))
        return [self._cut_like(text, text.translate(replacements)) for text in texts]

    def _cut_like(self, text: str, masked_text: str) -> list[str]:
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]


def _find_unsupported_chars(text: str) -> str:
    """Return the distinct letters and digits that tokenizers do not classify as such."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    candidates = "".join(
        map(chr, np.unique(code_points[code_points >= _FIRST_UNASSIGNED]).tolist())
    )
    alphanumerics = "".join(regex.findall(_LETTER_OR_DIGIT, candidates))
    return alphanumerics and Replace(Regex(_LETTER_OR_DIGIT), "").normalize_str(
        alphanumerics
    )
