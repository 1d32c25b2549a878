"""Derive the trigrams that a text must contain for a regular expression to match within it.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A query is a set of
alternatives, each a set of lowercase ASCII trigrams that must all be present. Constructs that
cannot be analysed make the query less selective, so it never produces false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _constants as syntax
from re import _parser as parser

Query = frozenset[frozenset[str]]

MATCH_ALL: Query = frozenset({frozenset()})
MAX_CLASS_CHARACTERS = 8
MAX_ALTERNATIVES = 32
# Spark and Python's parser interpret nested classes, class intersections and \v differently.
_INCOMPATIBLE_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*\[|&&|\\v")
_REPEAT_OPCODES = syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT


def trigram_query(pattern: str) -> Query:
    """Return the trigram query for ``pattern``, or ``MATCH_ALL`` if no trigram is required."""
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _analyze_sequence(parser.parse(pattern))[1]
    except re.error:
        return MATCH_ALL


def _analyze_sequence(items: Iterable[tuple]) -> tuple[set[str] | None, Query]:
    """Return the sequence's exact match set (None if unknown or too large) and trigram query."""
    suffixes, query, is_exact = {""}, MATCH_ALL, True
    for opcode, argument in items:
        strings, item_query = _analyze_item(opcode, argument)
        if strings is not None and len(suffixes) * len(strings) <= MAX_ALTERNATIVES:
            suffixes = {left + right for left in suffixes for right in strings}
        else:
            query = _and_queries(
                _and_queries(query, _query_from_strings(suffixes)), item_query
            )
            suffixes, is_exact = strings or {""}, False
    return suffixes if is_exact else None, _and_queries(
        query, _query_from_strings(suffixes)
    )


def _analyze_item(opcode, argument) -> tuple[set[str] | None, Query]:
    if opcode is syntax.LITERAL:
        return _expand_character_class([(opcode, argument)]), MATCH_ALL
    if opcode is syntax.IN:
        return _expand_character_class(argument), MATCH_ALL
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}, MATCH_ALL
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if opcode is syntax.BRANCH:
        strings, queries = zip(*map(_analyze_sequence, argument[1]), strict=True)
        query = _simplify_query(frozenset().union(*queries))
        return None if None in strings else set().union(*strings), query
    if opcode in _REPEAT_OPCODES:
        min_repeats, max_repeats, body = argument
        # Three repetitions cover every trigram that further repetitions could require.
        strings, query = _analyze_sequence(list(body) * min(max(min_repeats, 1), 3))
        if min_repeats == 0:
            return strings | {""} if strings and max_repeats == 1 else None, MATCH_ALL
        return strings if min_repeats == max_repeats <= 3 else None, query
    return None, MATCH_ALL


def _expand_character_class(members: Iterable[tuple]) -> set[str] | None:
    """Expand a class to lowercase characters, or return None unless it is a small ASCII set."""
    code_points: set[int] = set()
    for opcode, argument in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return None
        first, last = argument if opcode is syntax.RANGE else (argument, argument)
        if last > 127:
            return None
        code_points.update(range(first, last + 1))
    characters = {chr(code_point).lower() for code_point in code_points}
    return characters if len(characters) <= MAX_CLASS_CHARACTERS else None


def _query_from_strings(strings: set[str]) -> Query:
    return _simplify_query(
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
    )


def _and_queries(left: Query, right: Query) -> Query:
    product = _simplify_query(a | b for a in left for b in right)
    if len(product) <= max(MAX_ALTERNATIVES, len(left), len(right)):
        return product
    return min(left, right, key=len)


def _simplify_query(alternatives: Iterable[frozenset[str]]) -> Query:
    """Drop redundant alternatives: duplicates and strict supersets of another alternative."""
    distinct = set(alternatives)
    return frozenset(
        clause for clause in distinct if not any(other < clause for other in distinct)
    )
