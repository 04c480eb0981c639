"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

Labelled documents are hash-partitioned into shards of bounded size, each task fits its shard with FTRL-proximal, and
Spark averages the weights. The L1 penalty keeps the model sparse enough to broadcast, so scoring needs no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.corpus import (
    apply_text_udf,
    materialize,
    text_or_empty,
    configure_arrow_batch_size,
)
from stallbook.llm.ftrl import Ftrl, sigmoid
from stallbook.llm.words import WordHashes

# Unigrams, bigrams, and skip-grams with a one-word gap.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
INTERCEPT = 0

SHARD_BYTES = 16_000_000
# Minimum document size used for shard sizing, since a short document uses more memory than its text alone.
_MIN_BYTES = 500


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model stored as feature hashes and their weights."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        hashes, text_idx = _extract_features(texts)
        feature_idx = pd.Index(self.features).get_indexer(hashes)
        text_idx, feature_idx = _deduplicate_features(
            text_idx[feature_idx >= 0], feature_idx[feature_idx >= 0]
        )
        return pa.array(
            sigmoid(np.bincount(text_idx, self.weights[feature_idx], len(texts)))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learner: Ftrl = Ftrl(),
    max_examples: int = 500_000,
    max_weights: int = 200_000,
) -> ToxicityModel:
    """Train on documents whose ``doc_id`` has a non-null ``toxic`` in ``labels``; any value above 0 means toxic.

    Labelled documents are downsampled to at most ``max_examples`` by hashing the id. The model keeps the top
    ``max_weights`` weights by magnitude. Rows are deduplicated, and null ids are treated as unlabelled. With no
    training examples, the model scores every text as 0.5.
    """
    configure_arrow_batch_size(docs.sparkSession)
    sampled_labels = _sample_labels(docs, labels, max_examples)
    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    examples = texts.join(F.broadcast(sampled_labels), "doc_id")
    sizes = examples.select(
        "doc_id", F.xxhash64("text"), F.octet_length("text").alias("size")
    ).distinct()
    total_bytes = (
        sizes.agg(F.sum(F.greatest("size", F.lit(_MIN_BYTES)))).first()[0] or 1
    )
    n_shards = math.ceil(total_bytes / SHARD_BYTES)
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).cast("int")

    def fit(rows: pa.Table) -> pa.Table:
        return _fit_shard(rows, learner)

    shards = (
        materialize(examples.distinct())
        .withColumn("shard", shard)
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
    )
    weights = materialize(
        shards.applyInArrow(fit, "feature long, weight double, examples long")
    )
    n_examples = (
        weights.where(F.col("feature") == INTERCEPT).agg(F.sum("examples")).first()[0]
    )
    averaged = weights.groupBy("feature").agg(
        (F.sum(F.col("weight") * F.col("examples")) / n_examples).alias("weight")
    )
    top_weights = (
        averaged.orderBy(F.abs("weight").desc(), "feature").limit(max_weights).toArrow()
    )
    return ToxicityModel(
        top_weights["feature"].to_numpy(), top_weights["weight"].to_numpy()
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 to every row, based only on its full, untruncated text.

    Case and punctuation are ignored, and features are binary (present or absent). Null or empty text is scored
    using only the intercept.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(
        "score",
        apply_text_udf(
            docs, lambda texts: broadcast_model.value.score(texts), "double"
        ),
    )


def _sample_labels(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample at most ``max_examples`` labelled ids, so the result is small enough to broadcast."""
    is_toxic = F.max(F.col("toxic").cast("double")) > 0
    doc_labels = (
        labels.where(F.isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(is_toxic.alias("toxic"))
    )
    matched_labels = materialize(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    fraction = max_examples / max(matched_labels.count(), 1)
    sample_key = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 40)) / (
        1 << 40
    )
    return materialize(
        matched_labels.where(sample_key < fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )


def _fit_shard(rows: pa.Table, learner: Ftrl) -> pa.Table:
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    batches = [
        _extract_features(batch["text"]) for batch in rows.to_batches(max_chunksize=500)
    ]
    # Features that occur only once don't generalise to other texts, and dropping them saves most of the memory.
    sorted_hashes = np.concatenate([[INTERCEPT], *[hashes for hashes, _ in batches]])
    sorted_hashes.sort()
    features = pd.Index(
        pd.unique(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    )
    examples = []
    for hashes, text_idx in batches:
        feature_idx = features.get_indexer(hashes)
        text_idx, feature_idx = _deduplicate_features(
            text_idx[feature_idx >= 0], feature_idx[feature_idx >= 0]
        )
        examples += np.split(feature_idx, np.flatnonzero(np.diff(text_idx)) + 1)
    weights = learner.fit(
        examples, rows["toxic"].to_numpy().astype(float), len(features)
    )
    keep_mask = (weights != 0) | (features == INTERCEPT)
    columns = [
        features.values[keep_mask],
        weights[keep_mask],
        np.full(keep_mask.sum(), len(examples)),
    ]
    return pa.table(columns, names=["feature", "weight", "examples"])


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every feature occurrence, including the intercept."""
    words = WordHashes.from_lists(
        pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN]+")
    )
    ngrams = [words.grams(offsets) for offsets in NGRAM_OFFSETS]
    hashes = np.concatenate(
        [
            np.full(len(texts), INTERCEPT),
            *[hashes.view(np.int64) for hashes, _ in ngrams],
        ]
    )
    text_idx = np.concatenate(
        [np.arange(len(texts)), *[words.text_no[starts] for _, starts in ngrams]],
        dtype=np.int32,
    )
    return hashes, text_idx


def _deduplicate_features(
    text_idx: np.ndarray, feature_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs in sorted order."""
    pairs = np.sort(pd.unique(text_idx.astype(np.int64) << 32 | feature_idx))
    return pairs >> 32, pairs & 0xFFFFFFFF
