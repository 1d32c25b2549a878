"""TF-IDF weights for word shingles, with document frequencies computed over the whole corpus.

Nearly all shingles in a corpus are distinct, so their counts are too large to broadcast and too
expensive to join row by row. Instead, distinct texts are hash-partitioned into blocks. Each block
sends its distinct shingles, packed and pre-aggregated, to the buckets that sum the counts, and
receives the totals in the same order.

A task exchanges messages with at most ``MAX_FANOUT`` others. This keeps messages large and limits
skew: even a shingle that occurs in every text has at most that many entries. Above that many blocks
(16 GB of text), relays merge and forward the messages. One level of relays scales to 70 TB.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    mix64,
    lengths_to_offsets,
    pack_rows,
    ranges,
    offsets_to_row_indices,
    unpack_rows,
)
from starmart.llm.tasks import chunks, prepare_session
from starmart.llm.words import HASH_BASE, TokenizedTexts

BLOCK_BYTES = 4 << 20
MAX_FANOUT = 4096
# The bucket implies the high bytes of a shingle's hash, so the low five identify it in the bucket.
_BUCKET_ID_BYTES = 5
_REQUEST_SCHEMA = "asker long, hash_range long, names binary, counts binary"
_RESPONSE_SCHEMA = "asker long, hash_range long, counts binary"
_MAX_SEEN_TEXTS = 200_000


@dataclass(frozen=True)
class WeightedTexts:
    """The distinct shingles of each text in a block, as flat arrays delimited by ``offsets``."""

    fingerprints: pa.Array
    offsets: np.ndarray
    shingles: np.ndarray
    frequencies: np.ndarray
    weights: np.ndarray


def tf_idf(term_freqs: np.ndarray, doc_freqs: np.ndarray, num_texts: int) -> np.ndarray:
    """Compute ``(1 + ln tf) * (1 + log_N(N / df))``, where N and df count distinct texts.

    Using N as the log base gives a shingle found in every text half the weight of a unique one,
    regardless of corpus size. A steeper IDF would downweight the shingles shared by a large
    cluster of near-duplicates so much that the cluster could go undetected.
    """
    return (1 + np.log(term_freqs)) * (
        2 - np.log(doc_freqs) / math.log(max(num_texts, 2))
    )


def map_weighted_texts(
    texts: DataFrame,
    distinct_texts: int,
    distinct_bytes: int,
    width: int,
    function: Callable[[WeightedTexts], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    max_fan: int = MAX_FANOUT,
) -> DataFrame:
    """Apply ``function`` to the weighted shingles of each distinct text with at least one word.

    ``texts`` must have ``text`` and ``fingerprint`` columns. A shingle is ``width`` consecutive
    words, or all the words of a shorter text.
    """
    prepare_session(texts.sparkSession)
    block_count = distinct_bytes // block_bytes + 1
    num_stages = next(n for n in count(1) if max_fan**n >= block_count)
    stage = _ShuffleStage(
        fan=int(block_count ** (1 / num_stages)) + 1, number=1, last=num_stages
    )

    def build_requests(block: pa.Table) -> pa.Table:
        shingled = _ShingleBlock(block, width)
        block_id = block["block"][0]
        return stage.questions(block_id, shingled.distinct, np.bincount(shingled.codes))

    def apply_weights(block: pa.Table, responses: pa.Table) -> pa.Table:
        shingled = _ShingleBlock(block, width)
        totals = _unpack_in_request_order(responses)
        doc_freqs = totals[shingled.codes]
        shingles = shingled.distinct[shingled.codes]
        weights = tf_idf(shingled.repeats, doc_freqs, distinct_texts).astype(np.float32)
        return function(
            WeightedTexts(
                shingled.fingerprints, shingled.offsets, shingles, doc_freqs, weights
            )
        )

    # Both consumers of the blocks reuse the same shuffle output.
    blocks = (
        texts.select("fingerprint", "text")
        .mapInArrow(
            lambda batches: _hash_words(batches, width),
            "fingerprint binary, words binary",
        )
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), F.lit(block_count)))
        .groupBy("block")
    )
    responses = stage.answers(blocks.applyInArrow(build_requests, _REQUEST_SCHEMA))
    return blocks.cogroup(responses.groupBy("asker")).applyInArrow(
        apply_weights, schema
    )


@dataclass(frozen=True)
class _ShuffleStage:
    """One stage of the shuffle from blocks to buckets.

    Each stage splits every hash range ``fan`` ways and merges requesters in groups of ``fan``, so
    every task holds about as many shingles as a single block.
    """

    fan: int
    number: int
    last: int

    @property
    def name_bytes(self) -> int:
        return _BUCKET_ID_BYTES if self.number == self.last else 8

    def questions(
        self, requester: pa.Scalar, shingles: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Pack sorted, distinct shingles and their counts into one request per hash range."""
        hash_ranges = ((shingles >> 32) * self.fan**self.number >> 32).astype(np.int64)
        starts = np.flatnonzero(np.diff(hash_ranges, prepend=-1))
        offsets = np.append(starts, len(shingles))
        shingle_ids = (
            shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.name_bytes]
        )
        return pa.table(
            {
                "asker": pa.repeat(requester, len(starts)),
                "hash_range": hash_ranges[starts],
                "names": pack_rows(shingle_ids, offsets),
                "counts": pack_rows(counts.astype(np.float32), offsets),
            }
        )

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return one response per request, with its partial counts replaced by corpus totals."""
        relay = F.call_function("div", F.col("asker"), F.lit(self.fan))
        grouped = requests.withColumn("relay", relay).groupBy("hash_range", "relay")
        if self.number == self.last:
            return grouped.applyInArrow(
                lambda group: self._reply(group), _RESPONSE_SCHEMA
            )

        next_stage = replace(self, number=self.number + 1)
        forwarded = grouped.applyInArrow(
            lambda group: next_stage.questions(
                group["relay"][0], *self._merge(group)[:2]
            ),
            _REQUEST_SCHEMA,
        )
        parent_range = F.call_function("div", F.col("hash_range"), F.lit(self.fan))
        responses_df = next_stage.answers(forwarded).withColumn(
            "wider_range", parent_range
        )
        return grouped.cogroup(
            responses_df.groupBy("wider_range", "asker")
        ).applyInArrow(
            lambda group, responses: self._reply(
                group, _unpack_in_request_order(responses)
            ),
            _RESPONSE_SCHEMA,
        )

    def _merge(self, requests: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the distinct shingles, summed counts, inverse indices and request offsets."""
        counts, offsets = unpack_rows(requests["counts"], np.float32)
        shingle_ids = unpack_rows(requests["names"], np.uint8)[0].reshape(
            len(counts), -1
        )
        shingle_ids = (
            np.pad(shingle_ids, [(0, 0), (0, 8 - self.name_bytes)]).view("<u8").ravel()
        )
        shingles, codes = np.unique(shingle_ids, return_inverse=True)
        return shingles, np.bincount(codes, counts), codes, offsets

    def _reply(self, requests: pa.Table, totals: np.ndarray | None = None) -> pa.Table:
        _, sums, codes, offsets = self._merge(requests)
        counts = pack_rows(
            (sums if totals is None else totals).astype(np.float32)[codes], offsets
        )
        return requests.select(["asker", "hash_range"]).append_column("counts", counts)


def _unpack_in_request_order(responses: pa.Table) -> np.ndarray:
    return unpack_rows(responses.sort_by("hash_range")["counts"], np.float32)[0]


class _ShingleBlock:
    """A block's sorted ``distinct`` shingles and their term frequencies in each text."""

    def __init__(self, block: pa.Table, width: int) -> None:
        self.fingerprints = block["fingerprint"].unique()
        first_indices = pc.index_in(self.fingerprints, block["fingerprint"])
        words, word_offsets = unpack_rows(block["words"].take(first_indices), np.uint32)
        rolling_hashes = np.zeros(len(words) - width + 1, np.uint64)
        for position in range(width):
            rolling_hashes *= HASH_BASE
            rolling_hashes += words[position : position + len(rolling_hashes)]
        counts = np.diff(word_offsets) - width + 1
        shingles = mix64(rolling_hashes[ranges(word_offsets[:-1], counts)])
        self.distinct, codes = np.unique(shingles, return_inverse=True)
        pairs = offsets_to_row_indices(lengths_to_offsets(counts)) << 32 | codes
        pairs, self.repeats = np.unique(pairs, return_counts=True)
        self.codes = pairs & 0xFFFFFFFF
        self.offsets = np.searchsorted(pairs, np.arange(len(counts) + 1) << 32)


def _hash_words(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Encode texts as 32-bit word hashes, deduplicating within each task to avoid hot keys."""
    seen: set[bytes] = set()
    for batch in batches:
        if len(seen) > _MAX_SEEN_TEXTS:
            seen.clear()
        rows = enumerate(batch["fingerprint"].to_pylist())
        unseen = {
            fingerprint: row for row, fingerprint in rows if fingerprint not in seen
        }
        seen.update(unseen)
        batch = batch.take(np.fromiter(unseen.values(), np.int64))
        for chunk in chunks(batch["text"]):
            words = TokenizedTexts(batch["text"][chunk].to_pylist())
            hashes = words.hashes()
            counts = np.diff(words.offsets)
            has_words = counts > 0
            # Pad short texts to one shingle, using the otherwise unused high 32 hash bits.
            padding = np.add.reduceat(hashes, words.offsets[:-1][has_words]) >> 32
            offsets = lengths_to_offsets(np.maximum(counts[has_words], width))
            padded = np.repeat(padding.astype(np.uint32), np.diff(offsets))
            padded[ranges(offsets[:-1], counts[has_words])] = hashes
            fingerprints = batch["fingerprint"][chunk].filter(has_words)
            packed = pack_rows(padded, offsets)
            yield pa.record_batch({"fingerprint": fingerprints, "words": packed})
