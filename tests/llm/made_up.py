"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.session import create_local_dataframe

COLUMNS = "doc_id long, text string, lang string, source string"

# Column names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    *(
        "row",
        "document",
        "key",
        "count",
        "size",
        "line",
        "node",
        "digest",
        "origin",
        "point",
        "repeat",
        "others",
    ),
    *(
        "copies",
        "kept",
        "score",
        "toxic",
        "token_ids",
        "n_words",
        "rate",
        "place",
        "term",
        "owner",
        "odd.name",
    ),
)

_SYLLABLES = (
    "an",
    "be",
    "ci",
    "do",
    "el",
    "fa",
    "gu",
    "hi",
    "ko",
    "lu",
    "mé",
    "ne",
    "or",
    "pa",
    "st",
    "th",
)


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(rng: random.Random, num_sentences: int = 12) -> str:
    """Generate random capitalized sentences ending in full stops, a few per line."""
    sentences = [
        " ".join(generate_words(rng, rng.randint(6, 14))).capitalize() + "."
        for _ in range(num_sentences)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a corpus from ``texts`` with sequential IDs from 0 and a single language and source."""
    return create_local_dataframe(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        COLUMNS,
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column; empty, blank and very long texts; and duplicate texts, rows and IDs."""
    rng = random.Random(7)
    duplicate_text = generate_prose(rng)
    duplicate_row = (8, generate_prose(rng), "de", "books")
    return [
        (1, None, "en", "web"),
        (2, "", "en", "web"),
        (3, " \t\r\n\v\f\n", None, None),
        (4, generate_prose(rng, 4000), "en", "web"),
        (5, "x" * 100_000, "en", "web"),
        (6, duplicate_text, "en", None),
        (7, duplicate_text, None, "web"),
        duplicate_row,
        duplicate_row,
        (9, generate_prose(rng), "en", "web"),
        (9, generate_prose(rng), "en", "books"),
        (None, generate_prose(rng), "en", "web"),
        (None, duplicate_text, "en", "web"),
        (None, None, None, None),
        (-(2**63), "Ünï 漢字 😀 \x00 nb sp   ▁ <s>", "zz", ""),
        (2**63 - 1, "two words", "en", "web"),
    ]


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Build a corpus from ``make_edge_case_rows`` with an extra column for each name in ``CLASHING_NAMES``."""
    docs = create_local_dataframe(spark, make_edge_case_rows(), COLUMNS)
    return docs.select("*", *[F.lit("mine").alias(name) for name in CLASHING_NAMES])
