"""Byte-level BPE tokenizer that uses a segment tree to find the next merge.

A regex splits each text into pieces. Within a piece, the adjacent token pair with the lowest merge
rank is merged, leftmost first, until no pair forms a token. The ids match those produced by
tiktoken for the same ranks and pattern, without special tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import lengths_to_offsets, pack_rows, ranges, unpack_rows
from starmart.llm.splitting import RegexSplitter
from starmart.llm.tasks import TaskLocal, map_chunks, sanitize_text
from starmart.llm.word_memo import TOKEN_ID_DTYPE, WordTokenCache

# The pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NO_TOKEN = (1 << 30) - 1
_SMALL_BATCH_PIECES = 12


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file (one base64 token and its rank per line) and the split pattern."""

    rank_lines: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read the ranks on the driver. They ship with the tasks, so executors need no file access."""
        return cls(Path(path).read_bytes(), pattern)


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids``, packed as little-endian 32-bit integers, without a shuffle.

    Null or empty text yields no ids. Texts and pieces are never truncated, duplicate rows are kept,
    an existing ``token_ids`` column is replaced, and empty input produces empty output.
    """
    codec = TaskLocal(Codec, vocabulary)
    ids = map_chunks(
        docs.sparkSession,
        sanitize_text(text_column),
        lambda texts: codec.value.encode(texts),
        "binary",
    )
    return docs.withColumn("token_ids", ids)


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode packed token ids into a ``decoded`` column.

    Null ids decode to empty bytes, and out-of-vocabulary ids raise an error. The result is binary
    because a slice of a text's ids may end in the middle of a multi-byte character.
    """
    codec = TaskLocal(Codec, vocabulary)
    decoded = map_chunks(
        df.sparkSession,
        F.col(ids_column),
        lambda packed_ids: codec.value.decode(packed_ids),
        "binary",
    )
    return df.withColumn("decoded", decoded)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Run the equivalent of :func:`encode_texts` and :func:`decode_ids` in a single Python pass."""
    codec = TaskLocal(Codec, vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.value.decode(ids)], ["ids", "decoded"]
        )

    result = map_chunks(
        docs.sparkSession,
        sanitize_text(text_column),
        encode_and_decode,
        "ids binary, decoded binary",
    )
    return docs.withColumns({"token_ids": result["ids"], "decoded": result["decoded"]})


class Codec:
    """Encodes and decodes Arrow arrays."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        lines = map(bytes.split, filter(None, vocabulary.rank_lines.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._byte_ranks = np.array([self._ranks[bytes([byte])] for byte in range(256)])
        self._pairs = PairRanks(self._ranks)
        self._splitter = RegexSplitter(vocabulary.pattern)
        self._has_usual_pattern = vocabulary.pattern == SPLIT_PATTERN
        self._memo = WordTokenCache(self._encode_segments)

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._memo.encode(self._segments(texts))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        ids, offsets = unpack_rows(packed_ids, TOKEN_ID_DTYPE)
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("A token id is not in the vocabulary")
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")

    def _segments(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at guaranteed piece boundaries, so the regex runs only on uncached words.

        The default pattern never matches across a visible ASCII character followed by a space.
        With any other pattern, texts are left unsplit.
        """
        data, offsets = unpack_rows(texts.cast(pa.binary()), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._has_usual_pattern:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (
                data[:-1].view(np.int8) > ord(" ")
            )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pack_rows(data, boundaries).view(pa.string())
        return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), segments)

    def _encode_segments(self, segments: list[str]) -> list[bytes]:
        segment_pieces = self._splitter.split(segments)
        ids, offsets = self._encode_pieces(
            list(map(str.encode, chain.from_iterable(segment_pieces)))
        )
        packed_ids = pack_rows(
            ids.astype(TOKEN_ID_DTYPE),
            offsets[lengths_to_offsets(list(map(len, segment_pieces)))],
        )
        return packed_ids.to_numpy(zero_copy_only=False).tolist()

    def _encode_pieces(self, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces, and the offsets of each piece."""
        lengths = np.array(list(map(len, pieces)), np.int64)
        offsets = lengths_to_offsets(lengths)
        starts = offsets[:-1]
        byte_tokens = self._byte_ranks[np.frombuffer(b"".join(pieces), np.uint8)]
        # A piece found in the vocabulary is emitted as one token, even if merges would not reach it.
        piece_ranks = np.array(
            [self._ranks.get(piece, _NO_TOKEN) for piece in pieces], np.int64
        )
        is_token = piece_ranks != _NO_TOKEN
        tokens = np.full(len(byte_tokens), _NO_TOKEN)
        tokens[starts[is_token]] = piece_ranks[is_token]
        depths = np.frexp(lengths + 1)[1]
        for depth in set(depths[~is_token].tolist()):
            depth_mask = ~is_token & (depths == depth)
            byte_positions = ranges(starts[depth_mask], lengths[depth_mask])
            tokens[byte_positions] = merge_pieces(
                byte_tokens[byte_positions], lengths[depth_mask], depth, self._pairs
            )
        has_token = tokens != _NO_TOKEN
        return tokens[has_token], lengths_to_offsets(has_token)[offsets]


class PairRanks:
    """Merge ranks of token pairs, with scalar and vectorised lookups."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._by_pair = {
            ranks[token[:split_index]] << 32 | ranks[token[split_index:]]: rank
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(self._by_pair, np.int64))
        self._ranks = np.array([*self._by_pair.values(), _NO_TOKEN])

    def one(self, left: int, right: int) -> int:
        return self._by_pair.get(left << 32 | right, _NO_TOKEN)

    def many(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left << 32 | right)]


def merge_pieces(
    byte_tokens: np.ndarray, lengths: np.ndarray, depth: int, pair_ranks: PairRanks
) -> np.ndarray:
    """Apply all BPE merges to pieces of single-byte tokens, storing each token at its first byte.

    Each piece gets ``2 ** depth`` positions, padded at both ends, and a segment tree over them. A
    leaf packs the rank of the pair starting there into its high bits and the position into its low
    bits, so the minimum at the root is the leftmost pair with the lowest rank. All trees share one
    array, where node ``i`` has children ``2i`` and ``2i + 1``.
    """
    num_pieces = len(lengths)
    num_leaves = len(lengths) << depth
    positions = np.arange(num_leaves)
    byte_positions = ranges((np.arange(num_pieces) << depth) + 1, lengths)
    tokens = np.full(num_leaves, _NO_TOKEN)
    tokens[byte_positions] = byte_tokens
    tree = np.full(2 * num_leaves, _NO_TOKEN << 32)
    tree[num_leaves + byte_positions] = (
        pair_ranks.many(byte_tokens, tokens[byte_positions + 1]) << 32 | byte_positions
    )
    for level_start in (num_leaves >> height for height in range(1, depth + 1)):
        children = tree[2 * level_start : 4 * level_start]
        tree[level_start : 2 * level_start] = np.minimum(children[::2], children[1::2])
    state = tokens, positions - 1, positions + 1, tree

    # Vectorise merges while many pieces are active. For the last few, scalar operations are faster.
    roots = np.arange(num_pieces, 2 * num_pieces)
    while len(roots := roots[tree[roots] >> 32 != _NO_TOKEN]) > _SMALL_BATCH_PIECES:
        _merge(tree[roots], state, depth, pair_ranks.many, np.minimum)
    views = tuple(map(memoryview, state))
    for root in roots.tolist():
        while (root_value := views[-1][root]) >> 32 != _NO_TOKEN:
            _merge(root_value, views, depth, pair_ranks.one, min)
    return tokens[byte_positions]


def _merge(
    root_value, state: tuple, depth: int, rank_fn: Callable, min_fn: Callable
) -> None:
    """Apply the merge encoded in ``root_value`` (scalar or array) and update the three leaves."""
    tokens, prev_positions, next_positions, tree = state
    rank = root_value >> 32
    merged_pos = root_value & 0xFFFFFFFF
    removed_pos = next_positions[merged_pos]
    left_pos = prev_positions[merged_pos]
    right_pos = next_positions[removed_pos]
    tokens[merged_pos], tokens[removed_pos] = rank, _NO_TOKEN
    next_positions[merged_pos], prev_positions[right_pos] = right_pos, merged_pos
    leaf_updates = (
        (removed_pos, _NO_TOKEN),
        (merged_pos, rank_fn(rank, tokens[right_pos])),
        (left_pos, rank_fn(tokens[left_pos], rank)),
    )
    for position, new_rank in leaf_updates:
        node = len(tokens) + position
        value = new_rank << 32 | position
        tree[node] = value
        for _ in range(depth):
            value = min_fn(value, tree[node ^ 1])
            node = node >> 1
            tree[node] = value
