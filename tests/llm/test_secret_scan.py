"""Tests for secret detection and redaction. All credentials are synthetic test data."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.llm.queries import secret_scan
from starmart.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    find_candidate_rules,
    find_secrets,
    redact_secrets,
    build_trigram_index,
)
from starmart.llm.trigram_query import MATCH_ALL, trigram_query
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows, create_df

SCHEMA = "doc_id long, text string"
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "X7" * 8
FRAGMENTS = [
    *[
        "token",
        "TOKEN",
        "Api_Key",
        "apikey",
        "passwd",
        "secret",
        "ſecret",
        "to\u212aen",
    ],
    *[
        "=",
        ":",
        " = ",
        '": "',
        "'",
        " ",
        "\n",
        "🙂",
        "İ",
        "abc",
        "abcdefg",
        "AKIA",
        HEX[:23],
    ],
    *[
        HEX,
        ACCESS,
        "ghp_" + "x" * 36,
        "xoxb-" + "0" * 12,
        "-----BEGIN RSA PRIVATE KEY-----",
    ],
]
PATTERNS = st.recursive(
    st.sampled_from(["a", "bc", "Abc", "[ab]", "[^a]", "[a-z]", ".", "é", r"\d"]),
    lambda subpatterns: (
        st.builds("{}{}".format, subpatterns, subpatterns)
        | st.builds("({}|{})".format, subpatterns, subpatterns)
        | st.builds(
            "({}){}".format,
            subpatterns,
            st.sampled_from(["?", "*", "+", "{2}", "{4}", "{2,5}"]),
        )
    ),
    max_leaves=6,
)


def brute_force_spans(text: str | None, rules=RULES) -> list[tuple]:
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=25)) for _ in range(400)]
    return [
        *EDGE_CASE_TEXTS,
        "token:token: abcdefg",
        f"{HEX}pikey=abcdef",
        *random_texts,
    ]


def test_indexed_scan_matches_full_scan(spread_spark, texts):
    rows = [(i % 7 or None, text) for i, text in enumerate(texts)] * 2
    actual = find_secrets(create_df(spread_spark, rows, SCHEMA)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert list(map(tuple, row.secrets)) == brute_force_spans(row.text), row.text


def test_report_counts_and_hashes_base_rule_matches(spark, texts, tmp_path):
    create_df(spark, enumerate(texts), SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def format_spans(spans: list[tuple]) -> str:
        return ",".join("{}:{}:{}".format(*span) for span in spans)

    expected = []
    for doc_id, text in enumerate(texts):
        base_spans = brute_force_spans(text, BASE_RULES)
        counts = [
            sum(span[0] == rule.kind for span in base_spans) for rule in BASE_RULES
        ]
        digest = hashlib.sha256(format_spans(base_spans).encode()).hexdigest()
        expected.append(
            (doc_id, *counts, digest, format_spans(brute_force_spans(text)))
        )
    report = secret_scan(spark, str(tmp_path))
    assert_rows(report, expected)
    assert not re.search(
        "Python|Arrow", report._jdf.queryExecution().executedPlan().toString()
    )


@settings(deadline=None, max_examples=150)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(
        st.from_regex(pattern, fullmatch=True, alphabet="abcAéz1 ")
    ).lower()
    assert any(
        all(trigram in text for trigram in required)
        for required in trigram_query(pattern)
    )


def test_trigram_query_extracts_required_trigrams():
    assert trigram_query("Abcd|xy[zw]") == set(
        map(frozenset, [{"abc", "bcd"}, {"xyz"}, {"xyw"}])
    )
    assert trigram_query("key.*(ring)?val") == {frozenset({"key", "val"})}
    for pattern in ("[0-9a-f]{24,}", "abc|x", r"\p{L}abc", "[a[b]]cde"):
        assert trigram_query(pattern) == MATCH_ALL


def test_full_index_supports_new_rules_and_prunes_documents(spark):
    docs = create_df(spark, enumerate(["my PIN-42", "pin in-", "spin", None]), SCHEMA)
    postings = build_trigram_index(docs)
    rules = [SecretRule("pin", r"PIN-\d+")]
    assert find_candidate_rules(postings, rules).count() == 2
    secrets_df = find_secrets(docs, rules, postings=postings).select(
        "doc_id", F.inline("secrets")
    )
    assert_rows(secrets_df, [(0, "pin", 3, 9)])


def test_rules_without_trigrams_need_no_index(spark):
    secrets_df = find_secrets(
        create_df(spark, [(1, "a 12")], SCHEMA), [SecretRule("number", r"\d+")]
    )
    assert_rows(secrets_df.select(F.inline("secrets")), [("number", 2, 4)])


def test_redaction_merges_overlapping_secrets_and_preserves_other_columns(spark):
    cases = {
        f'🙂 token = "{HEX}"\ufeff é {ACCESS}': '🙂 [SECRET]"\ufeff é [SECRET]',
        f"{HEX}\ufeff{HEX}": "[SECRET]\ufeff[SECRET]",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    schema = f"{SCHEMA}, secrets int, rules int, document int, row int"
    docs = create_df(spark, [(1, text, 2, 3, 4, 5) for text in cases], schema)
    assert_rows(
        redact_secrets(docs), [(1, text, 2, 3, 4, 5) for text in cases.values()]
    )
    assert find_secrets(docs).columns == docs.columns


def test_redacts_long_text_with_many_secrets(spark):
    docs = create_df(
        spark, [(1, f"é {HEX} " * 20_000 + generate_text(100_000, 1) + ACCESS)], SCHEMA
    )
    expected = "é [SECRET] " * 20_000 + generate_text(100_000, 1) + "[SECRET]"
    assert redact_secrets(docs).first().text == expected
