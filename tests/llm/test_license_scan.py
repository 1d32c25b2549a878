from __future__ import annotations

from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmart.llm.corpus import read_corpus_table
from starmart.llm.license_scan import find_licenses
from starmart.llm.license_templates import TEMPLATES, LicenseTemplate
from starmart.llm.patience import align, longest_increasing_subsequence
from starmart.llm.queries import license_scan
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows, create_df

MIT = TEMPLATES[0].text
NOTICES = {
    template.license: template.text
    for template in sorted(TEMPLATES, key=lambda t: len(t.text))
}


def run_license_scan(spark, *texts, **options):
    docs = create_df(spark, enumerate(texts), "id int, text string")
    return find_licenses(docs, **options).orderBy("id").collect()


@given(st.permutations(range(8)))
def test_patience_sorting_finds_longest_increasing_subsequence(values):
    increasing = [
        subseq
        for size in range(9)
        for subseq in combinations(values, size)
        if [*subseq] == sorted(subseq)
    ]
    actual = tuple(
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    )
    assert actual in increasing and len(actual) == max(map(len, increasing))


@given(st.text("abcdefg"), st.text("abcdefg"))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(template, template)) == len(template)


def test_repeated_words_are_aligned_between_anchors():
    text = "x one y the z two y the z three x".split()
    template = "one the two the three".split()
    assert align(text, template) == [(1, 0), (3, 1), (5, 2), (7, 3), (9, 4)]


def test_distinguishes_similar_templates(spark):
    rows = run_license_scan(
        spark,
        *[
            f"{generate_text(50, 1)} {template.text} {generate_text(50, 2)}"
            for template in TEMPLATES
        ],
    )
    assert [row.licenses for row in rows] == [
        [template.license] for template in TEMPLATES
    ]


def test_detects_edited_notice_at_end_of_long_text(spark):
    notice = MIT.replace("free of charge", "at no cost").replace("\n", "\n * ").upper()
    prefix = f"🙂 the {generate_text(400_000, 3)} "
    [row] = run_license_scan(spark, prefix + notice)
    [(license, coverage, start, end)] = row.notices
    assert (license, start, end) == ("MIT", len(prefix), len(prefix + notice) - 1)
    assert 0.9 < coverage < 1


def test_tolerates_single_word_edits(spark):
    # The altered notices are synthetic test data.
    edits = [
        ("MIT", "sublicense", "sub license"),
        ("MIT", "sublicense", "sub-license"),
        ("MIT", "sublicense", "sublicence"),
        ("BSD-2-Clause", "Redistribution and", "Distribution and"),
        ("BSD-2-Clause", "reproduce", "include"),
        ("BSD-3-Clause", "endorse", "advertise"),
        ("ISC", "hereby", "herewith"),
        ("GPL-3.0", "GNU", "G.N.U."),
    ]
    rows = run_license_scan(
        spark, *[NOTICES[license].replace(old, new) for license, old, new in edits]
    )
    assert [row.licenses for row in rows] == [[license] for license, _, _ in edits]


def test_tolerates_at_most_20_percent_missing_words(spark):
    template_words = generate_text(20, 4).split()
    texts = [
        " ".join(
            word
            for i, word in enumerate(template_words)
            if (i - gap_start) % 20 >= num_missing
        )
        for num_missing in (4, 5)
        for gap_start in range(20)
    ]
    rows = run_license_scan(
        spark, *texts, templates=[LicenseTemplate("A", " ".join(template_words))]
    )
    assert [row.licenses for row in rows] == [["A"]] * 20 + [[]] * 20


def test_detects_gpl_3_only_header(spark):
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, version 3."
    )
    [row] = run_license_scan(spark, header)
    assert row.notices == [("GPL-3.0", 1.0, header.index("GNU"), len(header) - 1)]


def test_tolerates_inserted_clause_of_any_length(spark):
    # The altered notices are synthetic test data.
    split_notices = [
        ("GPL-2.0", "GNU General Public License of Example Inc.", "version 2"),
        ("LGPL-3.0", "GNU Lesser General Public License", "version 3"),
        ("Apache-2.0", "Apache License", "Version 2.0"),
        ("MIT", *MIT.rstrip(".").split(", including")),
    ]
    cases = [
        (license, f"{head} {generate_text(length, 5)} {tail}")
        for license, head, tail in split_notices
        for length in (3, 40, 5000)
    ]
    rows = run_license_scan(spark, *[text for _, text in cases])
    actual = [
        [(notice.license, notice.start, notice.end) for notice in row.notices]
        for row in rows
    ]
    assert actual == [[(license, 0, len(text))] for license, text in cases]


def test_gaps_cause_no_false_positives_or_negatives(spark):
    # The notices are synthetic test data.
    cases = {
        "See the GNU General Public License. Our editor is now in version 3.": [],
        "The GNU General Public License is printed at the end of chapter 3": [],
        "GNU General Public License version 2, as our editor in version 3": ["GPL-2.0"],
        "GNU General Public License (once the MIT License), version 3": [
            "GPL-3.0",
            "MIT",
        ],
        "Creative Commons Attribution-Share Alike 3.0": ["CC-BY-SA-3.0"],
        "Creative Commons Attribution Non-Commercial No Derivs 3.0": [
            "CC-BY-NC-ND-3.0"
        ],
    }
    assert [row.licenses for row in run_license_scan(spark, *cases)] == list(
        cases.values()
    )


def test_adjacent_edited_notices_are_not_merged(spark):
    # The altered notices are synthetic test data.
    first = MIT.replace("shall be included", "goes")
    second = MIT.replace("free of charge", "gratis")
    [row] = run_license_scan(spark, f"{first} {second}")
    expected_spans = [(0, len(first) - 1), (len(first) + 1, len(first) + len(second))]
    assert [(notice.start, notice.end) for notice in row.notices] == expected_spans


def test_ignores_fragments_and_out_of_order_words(spark):
    reversed_notice = " ".join(MIT.split()[::-1])
    texts = [
        MIT[200:400],
        reversed_notice,
        "mit einer neuen License",
        "all",
        "rights reserved",
    ]
    assert not any(
        row.notices for row in run_license_scan(spark, *texts, *EDGE_CASE_TEXTS)
    )


def test_detects_every_occurrence_of_a_notice(spark):
    reserved_row, mit_row = run_license_scan(
        spark, "All rights reserved.\n" * 50, f"{MIT} " * 3
    )
    assert (len(reserved_row.notices), len(mit_row.notices)) == (50, 3)


def test_handles_ties_duplicate_rows_and_column_collisions(spark):
    tied_templates = [
        LicenseTemplate(name, "for internal use only", "internal")
        for name in ("B", "A")
    ]
    docs = create_df(
        spark, [("For internal use only!", 1)] * 2, "text string, licenses int"
    )
    assert_rows(find_licenses(docs, tied_templates).select("licenses"), [(["A"],)] * 2)
    with pytest.raises(ValueError, match="key words"):
        find_licenses(docs, [LicenseTemplate("A", "some words", "absent")])


def test_corpus_scan_matches_substring_search(spark, medium_folder):
    phrases = {
        "Apache-2.0": "apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "gnu general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "mit license",
    }
    expected = [
        (
            row.doc_id,
            [
                license
                for license, phrase in phrases.items()
                if phrase in row.text.lower()
            ],
        )
        for row in read_corpus_table(spark, medium_folder).collect()
    ]
    assert any(licenses for _, licenses in expected)
    assert_rows(
        license_scan(spark, medium_folder).select("doc_id", "licenses"), expected
    )
