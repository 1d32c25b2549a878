"""Packs tokenised documents into as few fixed-length training sequences as it can.

The bin-packing plan is built from the histogram of piece lengths, which has at most one row per
possible length. It therefore covers the whole corpus and is independent of its partitioning.
Spark then ranks the pieces of each length and assigns them to the planned slots.
"""

from __future__ import annotations

import re
import struct
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from starmart.llm.arrays import (
    lengths_to_offsets,
    pack_rows,
    ranges,
    offsets_to_row_indices,
    unpack_rows,
)
from starmart.llm.bin_packing import BinGroup, plan_bins
from starmart.llm.tasks import TaskLocal, chunks, prepare_session, sanitize_text
from starmart.llm.word_memo import TOKEN_ID_DTYPE, WordTokenCache
from starmart.operators.frames import create_literal_df
from starmart.operators.joins import lookup_join
from starmart.session import materialize, get_shuffle_partitions

SEQUENCE_TOKENS = 2048
PIECES_PER_TASK = 100_000
_PLAIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
_SLOTS_SCHEMA = "length long, first_rank long, pieces long, first_sequence long, each long, offset long"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each text, append ``eos_token_id`` and split into pieces of up to ``capacity``.

    The result has ``key_col``, a zero-based ``piece`` index, ``start`` and ``length`` in tokens,
    and ``token_ids`` as little-endian 32-bit integers. A null or empty text yields one piece with
    only the EOS token. Rows with null or duplicate keys are processed normally, other columns are
    ignored, and empty input yields no pieces.
    """
    prepare_session(docs.sparkSession)
    encoder = TaskLocal(
        _build_encoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                ids, offsets = unpack_rows(
                    encoder.value(batch["text"][chunk]), TOKEN_ID_DTYPE
                )
                ids = np.insert(ids, offsets[1:], eos_token_id)
                token_counts = np.diff(offsets) + 1
                piece_counts = -(-token_counts // capacity)
                row_idx = offsets_to_row_indices(lengths_to_offsets(piece_counts))
                piece_idx = ranges(0, piece_counts)
                lengths = np.minimum(
                    token_counts[row_idx] - piece_idx * capacity, capacity
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"][chunk].take(row_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": lengths,
                        "token_ids": pack_rows(ids, lengths_to_offsets(lengths)),
                    }
                )

    texts = docs.select(
        F.col(key_col).alias("key"), sanitize_text(text_col).alias("text")
    )
    schema = f"key {texts.dtypes[0][1]}, piece int, start long, length long, token_ids binary"
    return texts.mapInArrow(tokenize_batches, schema).withColumnRenamed("key", key_col)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_task: int = PIECES_PER_TASK,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` based on its ``length``.

    Sequence ids are consecutive from 0. Duplicate rows each get their own slot. Rows of equal
    length are ordered by a hash of their values, so the result is deterministic. A length that is
    null, below 1 or above ``capacity`` raises an error. Existing ``sequence_id`` and ``offset``
    columns are overwritten.
    """
    spark = pieces.sparkSession
    rows = pieces.select(F.col("length").cast("long"), F.struct("*").alias("row"))
    rows = materialize(rows, "pieces")
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    length_counts = dict(rows.groupBy(length_or_zero).count().collect())
    slots = create_literal_df(
        spark,
        _iter_slots(plan_bins(length_counts, capacity)),
        StructType.fromDDL(_SLOTS_SCHEMA),
    )

    # Both broadcasts are bounded by the capacity: the plan has only a few bin groups per length.
    slot_index = F.col("rank") - F.col("first_rank")
    assigned_df = (
        _rank_within_length(rows, length_counts, pieces_per_task)
        .join(F.broadcast(slots), "length")
        .filter((slot_index >= 0) & (slot_index < F.col("pieces")))
    )
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_index, F.col("each")
    )
    offset = F.col("offset") + slot_index % F.col("each") * F.col("length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned_df.select(row.alias("row")).select("row.*")


def packing_manifest(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each piece's sequence and offset, with ``ids_crc32`` instead of its token ids."""
    pieces = tokenize_into_pieces(docs, tokenizer_path)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``token_ids`` and collect piece ``offsets`` for attention masks.

    A sequence has at most as many pieces as tokens, so group sizes are bounded.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    token_ids = F.aggregate(
        pieces["token_ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return packed_df.groupBy("sequence_id").agg(
        token_ids.alias("token_ids"), pieces["offset"].alias("offsets")
    )


def _iter_slots(plan: Sequence[BinGroup]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOTS_SCHEMA`` row with the rank range for each bin group and piece length."""
    next_rank, first_sequence = Counter(), 0
    for num_bins, contents in plan:
        offset = 0
        for length, per_bin in contents:
            yield length, next_rank[
                length
            ], num_bins * per_bin, first_sequence, per_bin, offset
            next_rank[length] += num_bins * per_bin
            offset += per_bin * length
        first_sequence += num_bins


def _rank_within_length(
    df: DataFrame, length_counts: dict[int, int], rows_per_task: int
) -> DataFrame:
    """Rank the rows of each length from 0, salting frequent lengths to avoid skew."""
    rows_per_task = min(
        rows_per_task,
        sum(length_counts.values()) // get_shuffle_partitions(df.sparkSession) + 1,
    )
    salt_counts = [
        (length, -(-count // rows_per_task)) for length, count in length_counts.items()
    ]
    salts_df = create_literal_df(
        df.sparkSession, salt_counts, StructType.fromDDL("length long, salts long")
    )
    salted_df = (
        df.join(F.broadcast(salts_df), "length")
        .withColumn("order", F.xxhash64(F.col("row").cast("string")))
        .withColumn("salt", F.pmod("order", "salts"))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    bucket_sizes = salted_df.groupBy("length", "salt").count()
    rank_offsets = bucket_sizes.select(
        "length", "salt", (running_total - F.col("count")).alias("ranks_before")
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("order")
    )
    joined_df = lookup_join(
        salted_df, materialize(rank_offsets, "first_ranks"), ["length", "salt"]
    )
    return joined_df.select(
        "length", "row", (F.col("ranks_before") + local_rank - 1).alias("rank")
    )


def _build_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes texts as packed token ids.

    If the tokenizer discards whitespace, each distinct word is encoded once and cached. Plain words
    go straight to the model through a character translation table, bypassing the normaliser and
    pre-tokenizer, which dominate the runtime. Both optimisations are checked on a probe string, and
    the encoder falls back to whole texts on a mismatch.
    """
    tokenizer = _get_tokenizer(definition)
    tokenize = tokenizer.model.tokenize
    letters = "".join(filter(_PLAIN_WORD_PATTERN.fullmatch, map(chr, range(256))))
    translation_table = {
        ord(letter): _normalize_letter(letter, tokenizer) for letter in letters
    }

    def encode_text(text: str) -> bytes:
        return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_word(word: str) -> bytes:
        if not (match := _PLAIN_WORD_PATTERN.fullmatch(word)):
            return encode_text(word)
        ids = [token.id for token in tokenize(match[1].translate(translation_table))]
        return _pack_ids(ids) + suffix_ids[match[2]]

    suffix_ids = {suffix: encode_text(suffix) for suffix in ("", ".", ",")}
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " ".join([" One  word,\tthen 2\r\n\nmore.", letters, *added_tokens, ""])
    cache = WordTokenCache(lambda words: list(map(encode_word, words)))
    if cache.encode(_pre_tokenize(pa.array([probe])))[0].as_py() != encode_text(probe):
        return lambda texts: pa.array(map(encode_text, texts.to_pylist()), pa.binary())
    return lambda texts: cache.encode(_pre_tokenize(texts))


def _pre_tokenize(texts: pa.Array) -> pa.ListArray:
    """Split on whitespace and before a trailing comma or full stop, and lowercase initial capitals.

    This reduces six variants of a word to one. Only ASCII characters with ASCII neighbours are
    changed, because Unicode normalisation never combines those.
    """
    data, offsets = unpack_rows(texts.cast(pa.binary()), np.uint8)
    is_lower, is_upper = (data - ord(first) < 26 for first in "aA")
    initial_idx = (
        np.flatnonzero((data[:-2] == ord(" ")) & is_upper[1:-1] & is_lower[2:]) + 1
    )
    punct_idx = (
        np.flatnonzero(
            is_lower[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        )
        + 1
    )
    data = data.copy()
    data[initial_idx] += ord("a") - ord("A")
    spaced = pack_rows(
        np.insert(data, punct_idx, ord(" ")),
        offsets + np.searchsorted(punct_idx, offsets),
    )
    return pc.ascii_split_whitespace(spaced.view(pa.string()))


@lru_cache(maxsize=1)
def _get_tokenizer(definition: str) -> Tokenizer:
    """Return one shared tokenizer per worker, as the library never frees an instance's cache."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _normalize_letter(letter: str, tokenizer: Tokenizer) -> str:
    if tokenizer.normalizer:
        letter = tokenizer.normalizer.normalize_str(letter)
    if tokenizer.pre_tokenizer:
        return "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(letter)
        )
    return letter


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
