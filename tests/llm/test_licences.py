"""Tests for licence detection."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plyworks.llm import queries
from plyworks.llm.licence_templates import TEMPLATES
from plyworks.llm.licences import find_best_passage, scan_licences
from tests.compare import assert_same_rows, read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, make_dataframe


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9), max_size=25),
    st.sets(st.integers(0, 6), min_size=1),
    st.floats(0.3, 1),
)
def test_size_bounded_passage_search_matches_brute_force(bigrams, template, min_dice):
    def dice(start: int, end: int) -> float:
        passage = set(bigrams[start:end])
        return 2 * len(passage & template) / (len(passage) + len(template))

    best_dice = max(
        dice(start, end) for end in range(len(bigrams) + 1) for start in range(end + 1)
    )
    actual_dice, start, end = find_best_passage(bigrams, template, min_dice)
    assert (
        actual_dice == best_dice == dice(start, end)
        if best_dice >= min_dice
        else actual_dice < min_dice
    )


def test_embedded_templates_match_only_their_own_licence(spark):
    texts = [
        f"{generate_text(n, 40)}\n{template.text.upper()}\n{generate_text(-n, 40)}"
        for n, template in enumerate(TEMPLATES)
    ]
    result_df = scan_licences(documents(spark, texts)).selectExpr(
        "doc_id", "matches.licence", "dice", "matches.start"
    )
    assert_same_rows(
        result_df,
        [(n, [template.licence], 1.0, [40]) for n, template in enumerate(TEMPLATES)],
    )


def test_edits_lower_dice_coefficient_and_mentions_do_not_match(spark):
    mit_text = max(
        (template.text for template in TEMPLATES if template.licence == "MIT"), key=len
    )
    texts = [
        mit_text.replace("free of charge", "gratis"),
        mit_text[: len(mit_text) // 2],
        "licensed under the old regime at MIT",
    ]
    texts += [
        "“Distributed under the MIT Licence” © All rights\n * reserved",
        "All rights",
        "reserved",
    ]
    edited, truncated, mention, two_notices, *fragments = scan_licences(
        documents(spark, texts)
    ).collect()
    assert edited.licence == "MIT" and 0.97 < edited.dice < 1
    assert [match.licence for match in two_notices.matches] == [
        "MIT",
        "LicenseRef-All-Rights-Reserved",
    ]
    assert [row.licence for row in (truncated, mention, *fragments)] == [None] * 4


def test_identifies_older_licence_versions(spark):
    notices = {
        "CC-BY-SA-3.0": "Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License.",
        "CC-BY-ND-2.5": "Licensed under a Creative Commons Attribution-NoDerivs 2.5 Generic licence.",
        "CC-BY-2.0": "Photo by a reader, licensed under CC BY 2.0.",
        "LGPL-2.1": "This library is free software; you can redistribute it and/or modify it under the terms of the "
        "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
        "License, or (at your option) any later version.",
    }
    result_df = scan_licences(documents(spark, notices.values())).select(
        "doc_id", "matches.licence"
    )
    assert_same_rows(result_df, [(n, [name]) for n, name in enumerate(notices)])


def test_handles_edge_case_and_long_texts(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(0, 800_000) + " Licensed under CC BY 4.0"),
    ]
    rows += [(50, "all rights reserved " * 20_000)] * 2
    expected = [(n, None) for n in range(len(EDGE_CASE_TEXTS))] + [(None, "CC-BY-4.0")]
    expected += [(50, "LicenseRef-All-Rights-Reserved")] * 2
    assert_same_rows(
        scan_licences(make_dataframe(spark, "documents", rows)).select(
            "doc_id", "licence"
        ),
        expected,
    )


def test_detects_all_sample_notices(spark, sample):
    markers = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "MIT": "the MIT License",
    }
    markers |= {
        "GPL-3.0": "Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    expected = [
        (
            row["doc_id"],
            ",".join(
                sorted(
                    name for name, marker in markers.items() if marker in row["text"]
                )
            ),
        )
        for row in read_table(sample, "documents").to_pylist()
    ]
    assert_same_rows(
        queries.document_licences(spark, sample).select("doc_id", "licences"), expected
    )


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="min_dice"):
        scan_licences(documents(spark), min_dice=0)
