"""Finds and redacts credentials with a trigram index, using only built-in Spark functions.

Each rule's regular expression is converted to a Boolean query over trigrams. Intersecting the
posting lists of those trigrams gives the candidate documents to run the expression on. A rule
without a required trigram runs on every document.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.llm.tasks import sanitize_text
from starmart.llm.trigram_query import MATCH_ALL, trigram_query
from starmart.operators.frames import with_columns_no_inline, create_literal_df
from starmart.session import materialize

MASK = "[SECRET]"
_SPANS_TYPE = "array<struct<start: long, rule: int, end: long, kind: string>>"
_TERMS_SCHEMA = "trigram string, rule int, alternative int, needed int"


@dataclass(frozen=True)
class SecretRule:
    """Detects one kind of secret as the leftmost non-overlapping matches of a Java regex.

    Matches whose ``group`` has fewer than ``min_length`` characters are dropped afterwards. The
    pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Credentials identified by their published formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]{11,31}-----)?",
    ),
    SecretRule("github", r"(?<!\w)gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"(?<!\w)xox[abp]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
)
RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    trigrams: Collection[str] | None = None,
) -> DataFrame:
    """Build an inverted index from each lowercase ``trigram`` to every ``document`` containing it.

    A full index can be persisted and reused for any rule. For a single scan, pass ``trigrams`` to
    build only the posting lists that will be read. Documents are identified by a hash of key and
    text, so keys may be null or duplicated; a hash collision only adds a candidate.
    """
    texts = docs.select(
        _document_hash(key_col, text_col),
        F.lower(sanitize_text(text_col)).alias("text"),
    )
    if trigrams is None:
        doc_trigrams = F.array_distinct(
            F.regexp_extract_all("text", F.lit("(?s)(?=(...))"), 1)
        )
    elif trigrams:
        chars_by_position = (
            sorted(set(chars)) for chars in zip(*trigrams, strict=True)
        )
        char_classes = (
            "".join(rf"\x{{{ord(char):x}}}" for char in chars)
            for chars in chars_by_position
        )
        candidates = F.regexp_extract_all(
            "text", F.lit("(?=([{}][{}][{}]))".format(*char_classes)), 1
        )
        doc_trigrams = F.array_intersect(candidates, F.lit(sorted(trigrams)))
    else:
        doc_trigrams = F.array().cast("array<string>")
    return texts.select(F.explode(doc_trigrams).alias("trigram"), "document")


def find_candidate_rules(postings: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """For each ``document``, return the ids of the indexed ``rules`` whose query it satisfies."""
    terms = create_literal_df(
        postings.sparkSession,
        _build_query_terms(rules),
        StructType.fromDDL(_TERMS_SCHEMA),
    )
    return (
        postings.join(F.broadcast(terms), "trigram")
        .groupBy("document", "rule", "alternative", "needed")
        .agg(F.size(F.collect_set("trigram")).alias("found"))
        .filter(F.col("found") == F.col("needed"))
        .groupBy("document")
        .agg(F.collect_set("rule").alias("rules"))
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    key_col: str = "doc_id",
    text_col: str = "text",
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every full match.

    Offsets are zero-based code points, and the end is exclusive. Spans are ordered by start, then
    by rule, and spans from different rules may overlap. Null or empty texts have no spans. Texts
    are never truncated, rows with null or duplicate keys are preserved, an existing ``secrets``
    column is overwritten, and empty input gives empty output. ``postings`` is an optional
    precomputed index of the same rows from :func:`build_trigram_index`.
    """
    row = F.col("row").withField("secrets", F.col("secrets"))
    return (
        _scan_documents(docs, rules, key_col, text_col, postings)
        .select(row.alias("row"))
        .select("row.*")
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    key_col: str = "doc_id",
    text_col: str = "text",
    mask: str = MASK,
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``mask``.

    Texts without secrets, including nulls, are unchanged.
    """
    masked = _mask_spans(sanitize_text(f"row.{text_col}"), F.col("secrets"), mask)
    redacted = F.when(F.size("secrets") > 0, masked).otherwise(F.col(f"row.{text_col}"))
    row = F.col("row").withField(text_col, redacted)
    return (
        _scan_documents(docs, rules, key_col, text_col, None)
        .select(row.alias("row"))
        .select("row.*")
    )


def _scan_documents(
    docs: DataFrame,
    rules: Sequence[SecretRule],
    key_col: str,
    text_col: str,
    postings: DataFrame | None,
) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its ``secrets``."""
    if postings is None:
        postings = build_trigram_index(
            docs, key_col, text_col, {term[0] for term in _build_query_terms(rules)}
        )
    # Materialize the candidates so Spark knows their size and, when they are few, can broadcast
    # them instead of shuffling the texts.
    candidates = materialize(find_candidate_rules(postings, rules), "candidates")
    rows = docs.select(_document_hash(key_col, text_col), F.struct("*").alias("row"))
    text = sanitize_text(f"row.{text_col}")
    spans = [F.array().cast(_SPANS_TYPE)]
    for rule_id, rule in enumerate(rules):
        is_indexed = trigram_query(rule.pattern) != MATCH_ALL
        is_candidate = F.array_contains("rules", rule_id) if is_indexed else F.lit(True)
        spans.append(
            F.when(is_candidate, _match_spans(text, rule, rule_id)).otherwise(spans[0])
        )
    secrets = F.transform(
        F.sort_array(F.concat(*spans)),
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    return with_columns_no_inline(
        rows.join(candidates, "document", "left"), secrets=secrets
    )


def _document_hash(key_col: str, text_col: str) -> Column:
    return F.xxhash64(key_col, text_col).alias("document")


def _build_query_terms(rules: Sequence[SecretRule]) -> list[tuple[str, int, int, int]]:
    return [
        (trigram, rule_id, alternative, len(trigrams))
        for rule_id, rule in enumerate(rules)
        for alternative, trigrams in enumerate(
            sorted(map(sorted, trigram_query(rule.pattern)))
        )
        for trigram in trigrams
    ]


def _match_spans(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Return a rule's match spans, computing offsets as prefix sums of match and gap lengths."""
    pattern = F.lit(rule.pattern)

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string).cast("long"))

    def make_span(end: Column, length: Column) -> Column:
        return F.struct(end - length, F.lit(rule_id), end, F.lit(rule.kind))

    def locate_matches(match_lengths: Column) -> Column:
        gap_lengths = F.slice(
            get_lengths(F.split(text, pattern)), 1, F.size(match_lengths)
        )
        ends = _prefix_scan(
            F.zip_with(gap_lengths, match_lengths, lambda gap, length: gap + length),
            add,
        )
        valid_or_null = F.zip_with(
            F.zip_with(ends, match_lengths, make_span),
            get_lengths(F.regexp_extract_all(text, pattern, rule.group)),
            lambda span, group_length: F.when(group_length >= rule.min_length, span),
        )
        spans = F.when(
            F.size(match_lengths) > 0, F.array_compact(valid_or_null).cast(_SPANS_TYPE)
        )
        return spans.otherwise(F.array().cast(_SPANS_TYPE))

    return _evaluate_once(
        get_lengths(F.regexp_extract_all(text, pattern, 0)), locate_matches
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the text segments outside the spans, using ``mask`` as the separator."""
    running_max_ends = _prefix_scan(spans["end"], F.greatest)
    starts = F.array_prepend(running_max_ends, F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(text).cast("long"))

    # UTF-32 can be sliced at any code point without scanning from the start. Prepend a byte order
    # mark to each slice, or the decoder would strip a leading one that belongs to the text.
    def join_segments(utf32: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            segment = F.substring(
                utf32, (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")
            )
            return F.when(
                start <= end,
                F.decode(F.concat(F.lit(b"\0\0\xfe\xff"), segment), "UTF-32"),
            )

        return F.array_join(F.zip_with(starts, ends, extract_segment), mask)

    return _evaluate_once(F.encode(text, "UTF-32"), join_segments)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers with a Hillis-Steele scan.

    Appending to an array one value at a time would take quadratic time on a text with many secrets.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        zeros = F.array_repeat(F.lit(0).cast("long"), stride)
        shifted = F.concat(zeros, F.slice(acc, 1, F.size(acc) - stride))
        combined = F.zip_with(
            acc, shifted, lambda current, previous: combine(current, previous)
        )
        return F.when(stride < F.size(acc), combined).otherwise(acc)

    strides = F.expr("transform(sequence(0, 30), power -> shiftleft(1, power))")
    return F.aggregate(strides, values, scan_step)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]
