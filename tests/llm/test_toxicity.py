"""Tests for the toxicity model. The toxic phrases here are synthetic."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stallbook.llm.corpus import read_table
from stallbook.llm.ftrl import Ftrl
from stallbook.llm.queries import toxicity_scores
from stallbook.llm.toxicity import fit_toxicity, with_toxicity
from stallbook.session import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    make_edge_case_corpus,
    make_edge_case_rows,
    corpus,
    generate_words,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def test_ftrl_updates_match_published_algorithm():
    learner, adjusted_grad_sum, squared_grad_sum = (
        Ftrl(alpha=0.5, beta=1, l1=0.7, l2=0.1, epochs=9),
        0.0,
        0.0,
    )

    def compute_weight() -> float:
        thresholded = (
            adjusted_grad_sum - math.copysign(learner.l1, adjusted_grad_sum)
            if abs(adjusted_grad_sum) > learner.l1
            else 0
        )
        return -thresholded / (
            (learner.beta + math.sqrt(squared_grad_sum)) / learner.alpha + learner.l2
        )

    for _ in range(learner.epochs):
        gradient = 1 / (1 + math.exp(-2 * compute_weight())) - 1
        adjusted_grad_sum += (
            gradient
            - (math.sqrt(squared_grad_sum + gradient**2) - math.sqrt(squared_grad_sum))
            / learner.alpha
            * compute_weight()
        )
        squared_grad_sum += gradient**2
    assert learner.fit([np.array([0, 2])], np.array([1.0]), 3) == pytest.approx(
        [compute_weight(), 0, compute_weight()]
    )


def test_sharded_training_learns_sparse_model_of_toxic_phrases_with_benign_words(
    spark, monkeypatch
):
    monkeypatch.setattr("stallbook.llm.toxicity.SHARD_BYTES", 200_000)
    phrase_labels = {
        "utter turnip": 1,
        "go {} yourself": 1,
        "turnip utter": 0,
        "yourself {} go": 0,
        "go {} {} yourself": 0,
    }
    rng = random.Random(3)
    sampled_phrases = rng.choices(list(phrase_labels), k=1200)
    texts = [
        " ".join(
            [
                *generate_words(rng, 10),
                phrase.format(*generate_words(rng, 2)),
                *generate_words(rng, 10),
            ]
        )
        for phrase in sampled_phrases
    ]
    labels = create_local_dataframe(
        spark,
        [
            (doc_id, phrase_labels[phrase])
            for doc_id, phrase in enumerate(sampled_phrases[:1000])
        ],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(corpus(spark, texts), labels)
    scores = model.score(
        pa.array([*texts[1000:], " ".join(generate_words(rng, 20)) + " UTTER, Turnip!"])
    ).to_numpy()
    assert (scores > 0.5).tolist() == [
        *[phrase_labels[phrase] for phrase in sampled_phrases[1000:]],
        True,
    ]
    assert len(model.features) < 100


def test_respects_max_examples_and_max_weights(spark):
    docs = corpus(spark, ["rude words here"] * 50)
    labels = docs.select("doc_id", F.lit(True).alias("toxic"))
    assert len(fit_toxicity(docs, labels, max_weights=2).features) == 2
    assert not fit_toxicity(docs, labels, max_examples=1).weights.any()


def test_edge_case_and_empty_corpora(spark):
    docs = make_edge_case_corpus(spark)
    labels = create_local_dataframe(
        spark,
        [(1, 0), (2, 0), (4, 0), (5, None), (8, 1), (8, 1), (9, 0), (None, 1), (99, 1)],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(docs, labels, Ftrl(l1=0.1))
    rows = with_toxicity(docs, model).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert {
        row.score
        for row in with_toxicity(
            docs, fit_toxicity(corpus(spark, []), labels)
        ).collect()
    } == {0.5}
    assert with_toxicity(corpus(spark, []), model).collect() == []


def test_accuracy_on_held_out_documents(spark, data_dir):
    input_dir = data_dir("sf0.1")
    rows = (
        toxicity_scores(spark, input_dir)
        .join(read_table(spark, input_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert np.mean([row.predicted for row in rows if row.held_out and row.toxic]) > 0.8
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        < 0.01
    )


def test_held_out_labels_have_no_effect(spark, supplied_dir, tmp_path):
    flipped_label = F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    read_table(spark, supplied_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, supplied_dir).drop("lang", "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)).collect(),
        toxicity_scores(spark, supplied_dir).collect(),
    )
