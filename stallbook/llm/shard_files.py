"""Training shard file format, with I/O that does not require Spark.

A shard contains only fixed-length sequences of little-endian token ids, in training order. The byte offset of a slot
(a position in that order) can therefore be computed directly, and a trainer only needs to checkpoint the next slot to
resume. I/O uses PyArrow, so the directory can be a shared filesystem path or an ``hdfs://``, ``s3://`` or ``gs://`` URI.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from pathlib import Path
from urllib.parse import quote, urlsplit

import numpy as np
from pyarrow import fs

MANIFEST_FILE = "manifest.json"


@dataclass(frozen=True)
class ShardLayout:
    """Shard metadata stored in ``manifest.json``. The last sequence of the token stream is padded with ``pad_id``."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    token_type: str
    pad_id: int
    key: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.token_type).itemsize

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * self.token_bytes

    def slots(self, shard: int) -> range:
        return range(
            shard * self.sequences_per_shard,
            min((shard + 1) * self.sequences_per_shard, self.n_sequences),
        )


class ShardFolder:
    """Reads and writes a directory of shards. The manifest marks the directory as complete."""

    def __init__(self, location: str):
        # Locations use Spark's path format, which is not percent-encoded.
        uri = quote(location.replace("s3a://", "s3://", 1), safe=":/@")
        is_plain_path = not urlsplit(location).scheme
        self._system, self._path = fs.FileSystem.from_uri(
            Path(location).absolute() if is_plain_path else uri
        )

    def layout(self) -> ShardLayout:
        with self._system.open_input_stream(f"{self._path}/{MANIFEST_FILE}") as stream:
            return ShardLayout(**json.loads(stream.read()))

    def sequences(
        self, start: int = 0, stop: int | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the token ids for each slot in ``[start, stop)``, using one seek followed by sequential reads."""
        layout = self.layout()
        stop = layout.n_sequences if stop is None else min(stop, layout.n_sequences)
        while start < stop:
            shard, slot_offset = divmod(start, layout.sequences_per_shard)
            end = min(stop, layout.slots(shard).stop)
            with self._system.open_input_file(
                f"{self._path}/{shard_name(shard)}"
            ) as file:
                data = file.read_at(
                    (end - start) * layout.stride, slot_offset * layout.stride
                )
            yield from np.frombuffer(data, layout.token_type).reshape(
                end - start, layout.sequence_length
            )
            start = end

    def write_shard(
        self, layout: ShardLayout, shard: int, chunks: Iterable[np.ndarray]
    ) -> None:
        self._write(shard_name(shard), chunks, len(layout.slots(shard)) * layout.stride)

    def write_manifest(self, layout: ShardLayout) -> None:
        payload = json.dumps(asdict(layout), indent=2).encode()
        self._write(MANIFEST_FILE, [payload], len(payload))

    def _write(
        self, name: str, chunks: Iterable[np.ndarray | bytes], expected_bytes: int
    ) -> None:
        """Write to a temporary file and rename it once complete. A retried task overwrites it with identical bytes."""
        temp_path = f"{self._path}/.{name}.{uuid.uuid4().hex}"
        with self._system.open_output_stream(temp_path) as stream:
            bytes_written = sum(stream.write(chunk) for chunk in chunks)
        if bytes_written != expected_bytes:
            raise OSError(
                f"{name} came to {bytes_written} bytes instead of {expected_bytes}"
            )
        self._system.move(temp_path, f"{self._path}/{name}")


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"
