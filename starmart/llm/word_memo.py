"""Cache token IDs by word to avoid re-tokenizing words that repeat across a corpus."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from itertools import islice
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc

# Token IDs are stored as little-endian uint32, the format that training jobs memory-map.
TOKEN_ID_DTYPE = "<u4"
TOKEN_BYTES = 4
MAX_CACHED_WORDS = 400_000


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class WordTokenCache:
    """A bounded cache of the packed token IDs that ``encode`` returns for each word."""

    def __init__(
        self,
        encode: Callable[[list[str]], Sequence[bytes]],
        capacity: int = MAX_CACHED_WORDS,
    ) -> None:
        self._encode = encode
        self._capacity = capacity
        self._ids: dict[str, bytes] = {}

    def encode(self, texts: pa.ListArray) -> pa.Array:
        """Encode each text, given as a list of words, into packed token IDs."""
        if len(self._ids) > self._capacity:
            # Frequent words tend to be cached first, so evict the newest entries.
            self._ids = dict(islice(self._ids.items(), self._capacity // 2))
        dict_array = texts.values.dictionary_encode()
        words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        if cache_misses := [word for word in words if word not in self._ids]:
            self._ids.update(zip(cache_misses, self._encode(cache_misses), strict=True))
        token_ids = pa.array(list(map(self._ids.get, words)), pa.binary()).take(
            dict_array.indices
        )
        return pc.binary_join(pa.ListArray.from_arrays(texts.offsets, token_ids), b"")
