"""Write a corpus as binary shards of token ids, pre-shuffled into training order.

Tokenized documents are concatenated in ``document_key`` order into one stream, then split into fixed-length sequences.
A keyed Feistel permutation assigns each sequence a slot, and each task writes the shards for one range of slots.
The output bytes depend only on the documents and parameters, not on how the data is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.corpus import (
    document_key,
    shuffles_freed,
    materialize,
    text_or_empty,
    configure_arrow_batch_size,
)
from stallbook.llm.feistel import FeistelPermutation
from stallbook.llm.piece_model import CompiledPieceModel
from stallbook.llm.shard_files import ShardLayout, ShardFolder
from stallbook.llm.tokens import read_model
from stallbook.llm.words import to_binary_array, to_byte_buffer
from stallbook.operators.fence import with_pushdown_barrier
from stallbook.scratch import scratch_scope
from stallbook.session import create_local_dataframe, get_shuffle_partitions
from stallbook.sources.files import HadoopFileSystem

DOCUMENT_INDEX_FILE = "documents.parquet"
_SEQUENCES_PER_BATCH = 512


def write_training_shards(
    docs: DataFrame,
    shard_dir: str,
    model_path: str | None = None,
    sequence_length: int = 2048,
    sequences_per_shard: int = 2048,
    key: int = 0,
    waves: int = 3,
) -> ShardLayout:
    """Write the shards, an index of document offsets in the token stream, and finally the manifest.

    ``shard_dir`` must be new or empty. Every row is encoded with SentencePiece, untruncated and wrapped in BOS and EOS
    ids. This includes duplicate rows and null ids; null or empty text yields only BOS and EOS. An empty corpus
    produces a manifest with no shards. Shards are written in ``waves`` sequential passes to reduce peak
    shuffle storage.
    """
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and waves must be positive"
        )
    spark = docs.sparkSession
    model_bytes = read_model(model_path)
    shard_dir = HadoopFileSystem(spark).absolute(shard_dir)
    if any(HadoopFileSystem(spark).matching(f"{shard_dir}/*")):
        raise FileExistsError(f"{shard_dir} is not empty")
    model = CompiledPieceModel.load(model_bytes)
    token_type = "<u2" if model.size <= 1 << 16 else "<u4"
    with scratch_scope(spark), shuffles_freed(spark):
        stream, n_tokens = _build_token_stream(docs, model_bytes, token_type)
        layout = ShardLayout(
            n_tokens,
            sequence_length,
            sequences_per_shard,
            token_type,
            model.end_id,
            key,
        )
        stream.select("doc_id", "first_token", "n_tokens").write.parquet(
            f"{shard_dir}/{DOCUMENT_INDEX_FILE}"
        )
        segments = _split_at_sequence_boundaries(stream, layout)
        shards_per_wave = max(-(-layout.n_shards // waves), 1)
        for start in range(0, layout.n_shards, shards_per_wave):
            _write_shards(
                segments,
                shard_dir,
                layout,
                range(layout.n_shards)[start : start + shards_per_wave],
            )
    ShardFolder(shard_dir).write_manifest(layout)
    return layout


def read_training_shards(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Read the shards as one row per sequence, with ``slot``, ``shard``, ``byte_offset``, ``sequence_no`` (index in
    the token stream), ``n_tokens`` (excluding padding) and ``token_ids`` (raw bytes).
    """
    layout = ShardFolder(shard_dir).layout()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = ShardFolder(shard_dir)
        for slots in (
            layout.slots(shard)
            for batch in batches
            for shard in batch["id"].to_pylist()
        ):
            sequences = folder.sequences(slots.start, slots.stop)
            for first_slot in slots[::_SEQUENCES_PER_BATCH]:
                records = [
                    sequence.tobytes()
                    for sequence in islice(sequences, _SEQUENCES_PER_BATCH)
                ]
                yield pa.record_batch(
                    {
                        "slot": np.arange(first_slot, first_slot + len(records)),
                        "token_ids": records,
                    }
                )

    rows = spark.range(layout.n_shards).mapInArrow(
        read_partition, "slot long, token_ids binary"
    )
    rows = rows.withColumn(
        "sequence_no",
        FeistelPermutation(layout.n_sequences, layout.key).backward(F.col("slot")),
    )
    remaining_tokens = layout.n_tokens - F.col("sequence_no") * layout.sequence_length
    return rows.select(
        "slot",
        F.expr(f"slot div {layout.sequences_per_shard}").alias("shard"),
        (F.col("slot") % layout.sequences_per_shard * layout.stride).alias(
            "byte_offset"
        ),
        "sequence_no",
        F.least(remaining_tokens, F.lit(layout.sequence_length)).alias("n_tokens"),
        "token_ids",
    )


def _build_token_stream(
    docs: DataFrame, model_bytes: bytes, token_type: str
) -> tuple[DataFrame, int]:
    """Return each document's packed ``token_ids`` and global ``first_token`` offset, plus the total token count."""
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    model = spark.sparkContext.broadcast(model_bytes)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for batch in batches:
            ids = CompiledPieceModel.load(model.value).encode(batch["text"])
            tokens = ids.values.to_numpy().astype(token_type)
            offsets = ids.offsets.to_numpy().astype(np.int64)
            partition_ids = np.full(len(batch), TaskContext.get().partitionId())
            packed = to_binary_array(tokens, offsets * tokens.itemsize).cast(
                pa.binary()
            )
            columns = [
                batch["doc_id"],
                partition_ids,
                batch_offset + offsets[:-1],
                np.diff(offsets),
                packed,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "part", "place", "n_tokens", "token_ids"]
            )
            batch_offset += len(tokens)

    # Rows with the same key have identical tokens, so splitting them by input partition doesn't change the stream.
    texts = docs.select(
        document_key().alias("document"),
        F.spark_partition_id().alias("read_in"),
        "text",
    )
    sorted_docs = texts.repartitionByRange("document", "read_in").sortWithinPartitions(
        "document"
    )
    sorted_docs = sorted_docs.select(
        "document.doc_id", F.make_valid_utf8(text_or_empty()).alias("text")
    )
    schema = f"doc_id {dict(sorted_docs.dtypes)['doc_id']}, part long, place long, n_tokens long, token_ids binary"
    encoded = materialize(sorted_docs.mapInArrow(encode_partition, schema))

    # Collects only one row per shuffle partition, regardless of corpus size.
    sizes = sorted(encoded.groupBy("part").sum("n_tokens").collect())
    starts = [0, *accumulate(size for _, size in sizes)]
    partition_offsets = create_local_dataframe(
        spark,
        [(part, start) for (part, _), start in zip(sizes, starts)],
        "part long, start long",
    )
    stream = encoded.join(F.broadcast(partition_offsets), "part").withColumn(
        "first_token", F.col("start") + F.col("place")
    )
    return stream, starts[-1]


def _split_at_sequence_boundaries(stream: DataFrame, layout: ShardLayout) -> DataFrame:
    """Pad the stream and split it at sequence boundaries, giving each ``piece`` a ``slot`` and offset (``place``)."""
    sequence_length = layout.sequence_length
    token_bytes = layout.token_bytes
    stream = stream.select("first_token", "n_tokens", "token_ids")
    if pad_length := -layout.n_tokens % sequence_length:
        padding = [
            (
                layout.n_tokens,
                pad_length,
                np.full(pad_length, layout.pad_id, layout.token_type).tobytes(),
            )
        ]
        stream = stream.union(
            create_local_dataframe(stream.sparkSession, padding, stream.schema.toDDL())
        )
    sequence_numbers = F.expr(
        f"sequence(first_token div {sequence_length}, (first_token + n_tokens - 1) div {sequence_length})"
    )
    start = F.greatest(F.col("sequence_no") * sequence_length, F.col("first_token"))
    end = (F.col("sequence_no") + 1) * sequence_length
    byte_offset = (start - F.col("first_token")) * token_bytes
    max_bytes = (end - start) * token_bytes
    segment = F.substring(
        "token_ids", byte_offset.cast("int") + 1, max_bytes.cast("int")
    )
    slot = FeistelPermutation(layout.n_sequences, layout.key).forward(
        F.col("sequence_no")
    )
    exploded = stream.withColumn("sequence_no", F.explode(sequence_numbers))
    return with_pushdown_barrier(
        exploded.select(
            slot.alias("slot"), start.alias("place"), segment.alias("piece")
        )
    )


def _write_shards(
    segments: DataFrame, shard_dir: str, layout: ShardLayout, shards: range
) -> None:
    """Write the given shards. Slots are contiguous, so equal ranges give balanced partitions without sampling."""

    def split_by_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            data, offsets = to_byte_buffer(batch["piece"])
            shard_ids, first_rows = np.unique(
                batch["slot"].to_numpy() // layout.sequences_per_shard,
                return_index=True,
            )
            yield from zip(shard_ids.tolist(), np.split(data, offsets[first_rows[1:]]))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, chunks in groupby(split_by_shard(batches), itemgetter(0)):
            ShardFolder(shard_dir).write_shard(
                layout, shard, map(itemgetter(1), chunks)
            )
            yield pa.record_batch({"shard": [shard]})

    n_partitions = min(len(shards), get_shuffle_partitions(segments.sparkSession))
    shard_offset_sql = f"(slot div {layout.sequences_per_shard} - {shards.start})"
    wave_segments = segments.filter(
        f"{shard_offset_sql} BETWEEN 0 AND {len(shards) - 1}"
    )
    partitioned = wave_segments.repartitionById(
        n_partitions,
        F.expr(f"int({shard_offset_sql} * {n_partitions} div {len(shards)})"),
    )
    sorted_segments = partitioned.sortWithinPartitions("slot", "place").select(
        "slot", "piece"
    )
    n_written = sorted_segments.mapInArrow(write_partition, "shard long").count()
    if n_written != len(shards):
        raise RuntimeError(f"{n_written} shards were written instead of {len(shards)}")
