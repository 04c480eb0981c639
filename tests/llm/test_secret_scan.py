"""Tests for secret scanning. All credentials here are fake and grant no access."""

from __future__ import annotations

import hashlib
import re

from stallbook.llm.corpus import read_table
from stallbook.llm.queries import document_secrets
from stallbook.llm.secret_scan import scan_secrets
from stallbook.session import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.made_up import make_edge_case_corpus, make_edge_case_rows, corpus

HEX_SECRET = "9f86d081884c7d659a2feaa0c55ad015"
AWS_ACCESS_KEY = "AKIA" + "MADEUP0FOR1TESTS"
OPAQUE_TOKEN = "mU7x_aD3e9Up4Fo2rT8eS5tQz1"

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
TRICKY_TEXTS = [
    f"😀 é \"API_KEY\" : '{HEX_SECRET}' and x{AWS_ACCESS_KEY}, {HEX_SECRET[:31]}, {HEX_SECRET.upper()}, {AWS_ACCESS_KEY[:15]}",
    "token=short passwd=token=abcdefgh secret:\tnot_after_a_tab apikey  =  12345678",
    "toKen=kelvin_sign_is_no_k ſecret=long_s_is_no_s token=token : swallowed_by_the_short_one",
    f"secret={AWS_ACCESS_KEY} {HEX_SECRET}{HEX_SECRET}",
    None,
]


def reference_secret_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def test_base_spans_match_reference_regexes(spark, supplied_dir, tmp_path):
    texts = [
        *TRICKY_TEXTS,
        *[doc.text for doc in read_table(spark, supplied_dir).collect()],
    ]
    corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for row, text in zip(
        document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect(),
        texts,
        strict=True,
    ):
        expected = reference_secret_spans(text)
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("live")
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in RULES] == [
            sum(kind in span for span in expected) for kind in RULES
        ]
        assert row.n_live == row.spans.count("live")


def test_assignment_span_includes_keyword_but_is_classified_by_value(spark, tmp_path):
    docs = corpus(spark, [f'😀 Password = "{HEX_SECRET}"', f"token:{HEX_SECRET}"])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    first_row = document_secrets(spark, str(tmp_path)).orderBy("doc_id").first()
    assert first_row.base_sha256 == hashlib.sha256(b"assign:2:46,hex:14:46").hexdigest()
    assert (first_row.spans, first_row.n_live) == (
        "assign:2:46,hex:14:46,live:14:46",
        1,
    )
    assert [
        secret.repositories
        for row in scan_secrets(docs).collect()
        for secret in row.secrets
    ] == [2] * 4


def test_owner_count_distinguishes_examples_from_live_secrets(spark):
    rows = [
        *[
            (1, f"{AWS_ACCESS_KEY} {OPAQUE_TOKEN[::-1]}", owner, repo)
            for owner in ("ann", "bob", None)
            for repo in ("app", None)
        ],
        *[
            (2, f"{HEX_SECRET} {OPAQUE_TOKEN}", "ann", f"fork{i % 40}")
            for i in range(200)
        ],
        (3, "password = changeme_please, ThisIsAnOrdinaryClassName2024", "bob", "app"),
    ]
    docs = create_local_dataframe(
        spark, rows, "doc_id long, text string, account string, project string"
    )
    actual = scan_secrets(docs, owner="account", repository="project").collect()
    assert len(actual) == len(rows)
    assert {(row.doc_id, *secret) for row in actual for secret in row.secrets} == {
        (1, 0, 20, "access", 3, 6, "example", 0),
        (2, 0, 32, "hex", 1, 40, "live", 0),
        (2, 33, 59, "opaque", 1, 40, "live", 33),
        (3, 0, 26, "assign", 1, 1, "placeholder", 11),
    }


def test_edge_case_and_empty_corpora(spark):
    assert_same_rows(
        scan_secrets(make_edge_case_corpus(spark)).collect(),
        [(row[0], []) for row in make_edge_case_rows()],
    )
    assert scan_secrets(corpus(spark, [])).collect() == []
