"""Tests for license detection. All copyright lines are synthetic."""

from __future__ import annotations

import textwrap

from stallbook.llm.corpus import read_table
from stallbook.llm.license_texts import ALL_RIGHTS_RESERVED, iter_license_texts
from stallbook.llm.licenses import build_license_catalogue, scan_licenses
from stallbook.llm.queries import document_licenses
from stallbook.session import create_local_dataframe
from tests.comparing import assert_same_rows, get_executed_plan
from tests.llm.made_up import make_edge_case_corpus, make_edge_case_rows, corpus


def get_license_text(license_id: str) -> str:
    untitled_texts = [
        text
        for known_id, _, text in iter_license_texts()
        if known_id == license_id and text.startswith("\n")
    ]
    return max(untitled_texts, key=len).strip()


def run_license_scan(spark, texts, catalogue=None):
    return scan_licenses(corpus(spark, texts), catalogue).orderBy("doc_id").collect()


def test_each_license_text_matches_only_its_own_license(spark):
    known_licenses = list(iter_license_texts())
    rows = run_license_scan(spark, [text for _, _, text in known_licenses])
    assert [(row.licenses, row.usage) for row in rows] == [
        ([license_id], usage) for license_id, usage, _ in known_licenses
    ]


def test_ignores_case_formatting_copyright_lines_and_spelling_variants(spark):
    mit = get_license_text("MIT")
    bsd = get_license_text("BSD-3-Clause")
    comment_block = "\r\n".join(f" * {line}" for line in textwrap.wrap(mit, 47))
    cases = {
        f"The MIT License (MIT)\n\nCopyright (c) 2019 Nobody Ltd.\n\n{mit}": "MIT",
        f"/*\r\n * © 2001-2004 Nobody\r\n{comment_block}\r\n */": "MIT",
        mit.upper()
        .replace("SUBLICENSE", "SUB-LICENCE")
        .replace('"', "”")
        .replace(" AND ", " & "): "MIT",
        "Copyright 2020, Nobody\nAll rights reserved.\n"
        + bsd.replace(" holder", "\nowner"): "BSD-3-Clause",
        bsd.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("3. ", "iii) "): "BSD-3-Clause",
    }
    assert [row.matches for row in run_license_scan(spark, cases)] == [
        [("text", 1, license_id)] for license_id in cases.values()
    ]


def test_changed_or_added_word_prevents_match(spark):
    texts = [
        get_license_text("MIT").replace("without restriction", "with restriction"),
        "Not released under the MIT License.",
    ]
    assert [(row.licenses, row.usage) for row in run_license_scan(spark, texts)] == [
        ([], None)
    ] * 2


def test_locates_embedded_notices_and_applies_strictest_terms(spark):
    texts = [
        "Intro.\n\nLicensed under the Apache\nLicence, Version 2.0.\n\nBody.\n# licensed under cc by-nc 4.0",
        "Body.\nCopyright 2021 Nobody. All rights reserved.",
        "Body.\nAll rights reserved.\nSPDX-License-Identifier: ISC",
    ]
    first, second, third = run_license_scan(spark, texts)
    assert first.matches == [
        ("line", 7, "CC-BY-NC-4.0"),
        ("paragraph", 2, "Apache-2.0"),
    ]
    assert (first.usage, second.usage, third.usage) == (
        "restricted",
        "reserved",
        "permissive",
    )
    assert third.licenses == ["ISC", ALL_RIGHTS_RESERVED]


def test_supports_custom_catalogue(spark):
    custom_rows = [
        ("House-1", "restricted", "For our eyes only."),
        ("Blank", "permissive", "..."),
        ("Void", None, None),
    ]
    catalogue = build_license_catalogue(spark).union(
        create_local_dataframe(
            spark, custom_rows, "license string, usage string, text string"
        )
    )
    assert [
        row.licenses
        for row in run_license_scan(spark, ["FOR OUR EYES ONLY", "", None], catalogue)
    ] == [["House-1"], [], []]


def test_handles_edge_case_and_empty_corpora(spark):
    expected = [
        (doc_id, [], None, [])
        for doc_id, _ in {row[:2] for row in make_edge_case_rows()}
    ]
    assert_same_rows(scan_licenses(make_edge_case_corpus(spark)).collect(), expected)
    assert run_license_scan(spark, []) == []


def test_scans_supplied_documents_without_python_udfs(spark, supplied_dir):
    markers = {
        "MIT Lic": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
        "rights": ALL_RIGHTS_RESERVED,
    }
    expected = [
        (
            doc.doc_id,
            sorted(
                license_id
                for marker, license_id in markers.items()
                if f" {marker}" in doc.text
            ),
        )
        for doc in read_table(spark, supplied_dir).collect()
    ]
    result_df = document_licenses(spark, supplied_dir).select("doc_id", "licenses")
    assert_same_rows(result_df.collect(), expected)
    assert any(
        license_ids for _, license_ids in expected
    ) and "Python" not in get_executed_plan(result_df)
