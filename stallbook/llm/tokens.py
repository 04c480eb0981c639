"""SentencePiece encoding and decoding of a corpus, with token ids identical to the sentencepiece library's.

Both are row-wise transformations with no shuffle, so null ids, duplicate rows and empty tables are preserved.
Only the model file, a fixed vocabulary, is broadcast.
"""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.corpus import apply_arrow_udf, apply_text_udf, pack_rows, unpack_rows
from stallbook.llm.piece_model import PieceModel
from stallbook.llm.words import to_binary_array

DEFAULT_MODEL = "piece_bpe_32k.model"


def read_model(model_path: str | None = None) -> bytes:
    """Read a model file and validate that it is supported. Defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    model_bytes = Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    PieceModel.load(model_bytes)
    return model_bytes


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``token_ids``: the BOS id, the tokens of the full text without truncation, and the EOS id.

    Null or empty text yields only the BOS and EOS ids. Out-of-vocabulary characters fall back to their UTF-8 bytes.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))
    ids = apply_text_udf(
        docs, lambda texts: PieceModel.load(model.value).encode(texts), "array<int>"
    )
    return docs.withColumn("token_ids", ids)


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, which is the original text with each U+2581 replaced by a space.

    A null or empty list yields an empty string. A null or out-of-vocabulary token id fails the job.
    """
    spark = encoded.sparkSession
    model = spark.sparkContext.broadcast(read_model(model_path))
    texts = apply_arrow_udf(
        spark,
        lambda ids: PieceModel.load(model.value).decode(ids),
        F.col("token_ids"),
        "string",
    )
    return encoded.withColumn("decoded", texts)


def round_trip(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Combine ``encode`` and ``decode`` in a single UDF, using one Python worker per task instead of two.

    Also adds ``id_bytes``, the token ids packed as little-endian 32-bit integers.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))
    columns = {"token_ids": "array<int>", "id_bytes": "binary", "decoded": "string"}

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        tokenizer = PieceModel.load(model.value)
        ids = tokenizer.encode(texts)
        id_bytes = to_binary_array(
            ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy()
        ).cast(pa.binary())
        return pa.StructArray.from_arrays(
            [ids, id_bytes, tokenizer.decode(ids)], names=list(columns)
        )

    fields = ", ".join(f"{name}: {data_type}" for name, data_type in columns.items())
    rows = pack_rows(
        docs, results=apply_text_udf(docs, encode_and_decode, f"struct<{fields}>")
    )
    return unpack_rows(rows, **{name: F.col("results")[name] for name in columns})
