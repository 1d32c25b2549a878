from __future__ import annotations

import base64
import hashlib
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.byte_bpe import Codec, Vocabulary, decode_ids, encode_texts
from starmart.llm.corpus import read_corpus_table
from starmart.llm.queries import byte_bpe_round_trip
from starmart.llm.word_memo import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, words
from tests.support import assert_rows, create_df


def build_reference_encoder(vocabulary: Vocabulary):
    lines = map(bytes.split, vocabulary.rank_lines.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), TOKEN_ID_DTYPE
    ).tobytes()


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def codec(vocabulary) -> Codec:
    return Codec(vocabulary)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return build_reference_encoder(vocabulary)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text() | st.text("ab 'st\n\t.1é\u00a0\x1c\x85"), min_size=1, max_size=30
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_ties_merge_leftmost_even_in_long_pretokens(codec, expected_ids):
    texts = [
        *["a" * size for size in range(70)],
        "=" * 20_001,
        "".join(words(5000, 1)),
        " " * 999,
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_unicode_word_boundaries_match_tiktoken(codec, expected_ids):
    characters = regex.findall(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # An apostrophe starts a new token after a letter but joins an unknown character's pre-token.
    texts = [
        "'s".join(characters[start : start + 200])
        for start in range(0, len(characters), 199)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_supports_custom_vocabulary_and_pattern():
    custom_vocab = Vocabulary.from_file(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"), r"\S+\s?|\s"
    )
    texts = [*filter(None, EDGE_CASE_TEXTS), generate_text(500, 2)]
    assert Codec(custom_vocab).encode(pa.array(texts)).to_pylist() == [
        *map(build_reference_encoder(custom_vocab), texts)
    ]


def test_decode_rejects_unknown_token_ids(codec):
    with pytest.raises(IndexError):
        codec.decode(pa.array([np.array([60_000], TOKEN_ID_DTYPE).tobytes()]))


def test_handles_edge_cases_duplicate_rows_and_column_collisions(
    spark, vocabulary, expected_ids
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, f"{generate_text(1000, 3)}\n" * 400]
    schema = "text string, token_ids int, decoded int"
    docs = create_df(spark, [(text, 0, 0) for text in texts], schema)
    decoded_df = decode_ids(encode_texts(docs, vocabulary), vocabulary)
    assert_rows(
        decoded_df,
        [(text, expected_ids(text), (text or "").encode()) for text in texts],
    )
    null_ids_df = create_df(spark, [(None,)], "token_ids binary")
    assert_rows(decode_ids(null_ids_df, vocabulary), [(None, b"")])


def test_round_trip_query_reports_token_counts_and_digests(
    spark, small_folder, expected_ids
):
    expected = [
        (
            doc_id,
            len(ids) // 4,
            *[hashlib.sha256(data).hexdigest() for data in (ids, text.encode())],
        )
        for doc_id, text in read_corpus_table(spark, small_folder)
        .select("doc_id", "text")
        .collect()
        for ids in [expected_ids(text)]
    ]
    assert_rows(byte_bpe_round_trip(spark, small_folder), expected)
