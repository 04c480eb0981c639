"""Tests that encoding and decoding match the sentencepiece library."""

from __future__ import annotations

import hashlib
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from stallbook.llm import tokens
from stallbook.llm.backtracking import BacktrackingEncoder
from stallbook.llm.corpus import read_table
from stallbook.llm.piece_model import CompiledPieceModel, PieceModel
from stallbook.llm.queries import token_round_trip
from tests.comparing import assert_same_rows
from tests.llm.made_up import make_edge_case_corpus, make_edge_case_rows, corpus

REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=tokens.read_model())

FRAGMENTS = [*" \n\r▁a=-.é漢😀1", " " * 7, "the", "ing", "====", "<s>", "<0x41>"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
VOCABULARIES = st.dictionaries(
    st.text("ab", min_size=2, max_size=5), st.integers(0, 4), max_size=30
)
TOKEN_IDS = (
    st.sampled_from([0, 1, 2, 35, 259, 28705])
    | st.integers(3, 258)
    | st.integers(0, 31_999)
)


def reference_bpe(text: str, scores: dict[str, int]) -> list[str]:
    """Apply naive byte-pair encoding by repeatedly merging the highest-scoring adjacent pair."""
    parts = list(text)
    while pairs := [
        (-scores[a + b], index)
        for index, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in scores
    ]:
        index = min(pairs)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


@settings(max_examples=500, deadline=None, database=None)
@given(VOCABULARIES, st.text("ab", max_size=40))
def test_backtracking_matches_reference_bpe_including_tied_scores(pieces, text):
    scores = {"a": 0, "b": 0, **pieces}
    assert BacktrackingEncoder(scores).split(text) == reference_bpe(text, scores)


@pytest.mark.parametrize("kind", [PieceModel, CompiledPieceModel])
@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_batch_encode_matches_sentencepiece(kind, texts):
    encoded = kind.load(tokens.read_model()).encode(
        pa.array(["sliced off", *texts])[1:]
    )
    assert encoded.to_pylist() == REFERENCE_TOKENIZER.encode(
        texts, add_bos=True, add_eos=True
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.lists(TOKEN_IDS, max_size=8), max_size=4))
def test_decode_matches_sentencepiece(id_lists):
    decoded = PieceModel.load(tokens.read_model()).decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) if ids else "" for ids in id_lists
    ]


@pytest.mark.parametrize("run", [" ", "=", "ab"])
def test_encodes_long_run_without_split_points(run):
    text = run * 100_001
    assert PieceModel.load(tokens.read_model()).encode(pa.array([text]))[0].as_py()[
        1:-1
    ] == REFERENCE_TOKENIZER.encode(text)


def test_full_cache_does_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(PieceModel, "cached_segments", 10)
    model = PieceModel.load(tokens.read_model())
    for text in [row[1] for row in make_edge_case_rows()[5:12]]:
        assert model.encode(pa.array([text]))[0].as_py()[
            1:-1
        ] == REFERENCE_TOKENIZER.encode(text)


def test_rejects_out_of_range_ids_and_non_bpe_models():
    with pytest.raises(ValueError, match="between 0 and 31999"):
        PieceModel.load(tokens.read_model()).decode(pa.array([[32_000]]))
    unigram = ModelProto.FromString(tokens.read_model())
    unigram.trainer_spec.model_type = TrainerSpec.UNIGRAM
    with pytest.raises(ValueError, match="be of type BPE"):
        PieceModel(unigram)


def test_edge_case_and_empty_corpora(spark):
    result = tokens.decode(tokens.encode(make_edge_case_corpus(spark))).select(
        "doc_id", "token_ids", "decoded", "row"
    )
    encoded = [
        (row[0], REFERENCE_TOKENIZER.encode(row[1] or "", add_bos=True, add_eos=True))
        for row in make_edge_case_rows()
    ]
    assert_same_rows(
        result.collect(),
        [
            (doc_id, ids, REFERENCE_TOKENIZER.decode(ids), "mine")
            for doc_id, ids in encoded
        ],
    )
    assert tokens.decode(tokens.encode(corpus(spark, []))).collect() == []


def test_invalid_utf8_and_null_token_arrays(spark):
    assert (
        tokens.decode(tokens.encode(spark.sql("SELECT string(x'61FF62') AS text")))
        .first()
        .decoded
        == "a�b"
    )
    assert (
        tokens.decode(spark.sql("SELECT CAST(NULL AS array<int>) AS token_ids"))
        .first()
        .decoded
        == ""
    )


def test_round_trip_digests_match_reference_on_supplied_documents(spark, supplied_dir):
    expected = []
    for doc in read_table(spark, supplied_dir).collect():
        ids = REFERENCE_TOKENIZER.encode(doc.text, add_bos=True, add_eos=True)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            REFERENCE_TOKENIZER.decode(ids).encode(),
        )
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *[hashlib.sha256(data).hexdigest() for data in payloads],
            )
        )
    assert_same_rows(token_round_trip(spark, supplied_dir).collect(), expected)
