"""Tests that training shards store each token exactly once, are shuffled by key, and can be read from any slot."""

from __future__ import annotations

import hashlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stallbook.llm.feistel import FeistelPermutation
from stallbook.llm.queries import training_sequences
from stallbook.llm.shard_files import ShardFolder
from stallbook.llm.tokens import read_model
from stallbook.llm.training_order import (
    DOCUMENT_INDEX_FILE,
    read_training_shards,
    write_training_shards,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import make_edge_case_corpus, make_edge_case_rows, corpus

SMALL_SHARD_OPTIONS = {"sequence_length": 97, "sequences_per_shard": 150}


def read_shards(directory: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(directory.glob("*.bin"))}


@pytest.fixture(scope="module")
def shard_dir(spark, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("shards") / "with space"
    write_training_shards(
        make_edge_case_corpus(spark), str(output_dir), **SMALL_SHARD_OPTIONS
    )
    return output_dir


@pytest.mark.parametrize("size", [1, 2, 5, 64, 65, 1001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, key=3)
    slots = spark.range(size).withColumn("slot", permutation.forward(F.col("id")))
    rows = slots.withColumn("back", permutation.backward(F.col("slot"))).collect()
    assert sorted(row.slot for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_permutations_are_uncorrelated_with_input_and_each_other(spark):
    slots = spark.range(5000).select(
        "id", *[FeistelPermutation(5000, key).forward(F.col("id")) for key in (1, 2)]
    )
    columns = np.array(slots.collect()).T
    correlations = np.corrcoef([*columns, np.roll(columns[1], 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.05


def test_shards_round_trip_all_documents(spark, shard_dir):
    layout = ShardFolder(str(shard_dir)).layout()
    rows = read_training_shards(spark, str(shard_dir)).collect()
    assert (
        sorted(row.slot for row in rows)
        == sorted(row.sequence_no for row in rows)
        == [*range(layout.n_sequences)]
    )
    token_stream = np.frombuffer(
        b"".join(
            row.token_ids for row in sorted(rows, key=lambda row: row.sequence_no)
        ),
        "<u2",
    )
    index = spark.read.parquet(str(shard_dir / DOCUMENT_INDEX_FILE)).collect()
    tokenizer = SentencePieceProcessor(model_proto=read_model())
    assert_same_rows(
        [
            (doc_id, token_stream[offset : offset + count].tolist())
            for doc_id, offset, count in index
        ],
        [
            (row[0], tokenizer.encode(row[1] or "", add_bos=True, add_eos=True))
            for row in make_edge_case_rows()
        ],
    )
    assert (
        sum(row.n_tokens for row in rows)
        == sum(entry.n_tokens for entry in index)
        == layout.n_tokens
    )
    assert set(token_stream[layout.n_tokens :]) == {layout.pad_id}


def test_reading_resumes_at_any_slot(shard_dir):
    shard_folder = ShardFolder(str(shard_dir))
    all_sequences = np.frombuffer(
        b"".join(read_shards(shard_dir).values()), "<u2"
    ).reshape(-1, 97)
    assert len(read_shards(shard_dir)) == shard_folder.layout().n_shards > 3
    for start, stop in (
        (0, None),
        (149, 301),
        (150, 151),
        (len(all_sequences) - 1, 10**9),
        (10**9, None),
    ):
        assert [
            ids.tolist() for ids in shard_folder.sequences(start, stop)
        ] == all_sequences[start:stop].tolist()


def test_shard_bytes_depend_on_key_but_not_on_partitioning(
    spark, cluster_like, shard_dir, tmp_path
):
    cluster_like.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    cluster_like.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    cluster_like.conf.set("spark.sql.shuffle.partitions", "3")
    write_training_shards(
        make_edge_case_corpus(cluster_like).coalesce(2),
        str(tmp_path / "split"),
        waves=1,
        **SMALL_SHARD_OPTIONS,
    )
    assert read_shards(tmp_path / "split") == read_shards(shard_dir)
    write_training_shards(
        make_edge_case_corpus(spark),
        str(tmp_path / "keyed"),
        key=1,
        waves=1,
        **SMALL_SHARD_OPTIONS,
    )
    assert read_shards(tmp_path / "keyed") != read_shards(shard_dir)


def test_incomplete_shard_is_not_committed(shard_dir, tmp_path):
    with pytest.raises(OSError, match="instead of"):
        ShardFolder(str(tmp_path)).write_shard(
            ShardFolder(str(shard_dir)).layout(), 0, [np.zeros(5, np.uint8)]
        )
    assert read_shards(tmp_path) == {}


def test_empty_corpus_writes_no_shards_and_existing_output_is_rejected(spark, tmp_path):
    assert write_training_shards(corpus(spark, []), str(tmp_path)).n_shards == 0
    assert read_training_shards(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_training_shards(corpus(spark, ["more"]), str(tmp_path))


def test_sequence_byte_offsets_match_shard_contents(spark, data_dir, tmp_path):
    rows = training_sequences(spark, data_dir("sf0.001"), str(tmp_path)).collect()
    (data,) = read_shards(tmp_path).values()
    assert len(data) == 4096 * len(rows)
    assert all(
        hashlib.sha256(data[row.byte_offset :][:4096]).hexdigest() == row.ids_sha256
        for row in rows
    )
