"""End-to-end tests for the corpus pipeline."""

from __future__ import annotations

import random
from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from stallbook.llm.tokens import read_model
from stallbook.session import create_local_dataframe
from tests.llm.made_up import (
    CLASHING_NAMES,
    COLUMNS,
    make_edge_case_corpus,
    corpus,
    generate_prose,
)


def run_pipeline(docs, data_dir) -> list:
    docs.write.parquet(str(data_dir / "documents.parquet"))
    return corpus_pipeline.run(docs.sparkSession, str(data_dir)).collect()


def test_applies_all_stages(spark, tmp_path):
    rng = random.Random(1)
    footer = "\nSubscribe to our made-up newsletter, issue "
    clean_texts = [generate_prose(rng) for _ in range(60)]
    texts = [text + footer + str(i % 10) for i, text in enumerate(clean_texts)]
    # Add a low-quality text, a duplicate, and a near-duplicate that shares no lines with its original.
    texts += [
        generate_prose(rng).upper(),
        clean_texts[0],
        clean_texts[1].replace("\n", " ") + " More.",
    ]
    news_df = create_local_dataframe(
        spark, [(100 + i, text, "en", "news") for i, text in enumerate(texts)], COLUMNS
    )
    rows = run_pipeline(
        make_edge_case_corpus(spark).unionByName(news_df, allowMissingColumns=True),
        tmp_path,
    )

    tokenizer = SentencePieceProcessor(model_proto=read_model())
    news_counts = Counter(
        (row.doc_id, tokenizer.decode(row.token_ids))
        for row in rows
        if row.source == "news"
    )
    assert news_counts == dict.fromkeys(enumerate([texts[0], *clean_texts[1:]], 100), 2)
    edge_case_rows = [row for row in rows if row.source != "news"]
    assert {row.doc_id for row in edge_case_rows} == {4, 6, 8, 9, None}
    assert max(Counter(row.ids_sha256 for row in edge_case_rows).values()) <= 2
    assert {
        row[name]
        for row in edge_case_rows
        for name in CLASHING_NAMES
        if name != "token_ids"
    } == {"mine"}


def test_handles_empty_corpus(spark, tmp_path):
    assert run_pipeline(corpus(spark, []), tmp_path) == []
