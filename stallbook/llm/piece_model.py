"""A SentencePiece BPE model that encodes and decodes Arrow batches."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from stallbook.llm.backtracking import BacktrackingEncoder
from stallbook.llm.words import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
)

MAX_CACHED_SEGMENT_LENGTH = 64

_PieceType = ModelProto.SentencePiece
_SPACE_MARK = "▁"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PieceModel:
    """Backtracking BPE tokenizer. Raises ``ValueError`` for a model whose output it cannot reproduce exactly."""

    # Each cache entry takes about 150 bytes and stays in worker memory while other operators run.
    cached_segments = 1 << 18

    @classmethod
    @lru_cache(maxsize=2)
    def load(cls, serialized: bytes) -> PieceModel:
        """Load a model from the contents of a ``.model`` file. Each worker reuses it and its caches across tasks."""
        return cls(ModelProto.FromString(serialized))

    def __init__(self, model: ModelProto):
        self._model = model
        self._ids = {
            _piece_to_text(piece): piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.type == _PieceType.NORMAL
        }
        self._characters = frozenset(piece for piece in self._ids if len(piece) == 1)
        self._byte_ids = {
            _piece_to_byte(piece): piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.type == _PieceType.BYTE
        }
        self._segment_ids: dict[bytes, bytes] = {}
        self.begin_id = model.trainer_spec.bos_id
        self.end_id = model.trainer_spec.eos_id
        self.size = len(model.pieces)
        self._require_support()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, adding the BOS and EOS ids."""
        data, offsets = self._normalized(texts)
        # No token can span a byte pair that occurs in no piece, so texts split into independent segments there.
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        segments = to_binary_array(data, split_offsets).dictionary_encode()
        encoded = self._encode_with_cache(
            segments.dictionary.to_numpy(zero_copy_only=False)
        )
        id_bytes, id_offsets = to_byte_buffer(
            pa.array(encoded, pa.large_binary()).take(segments.indices)
        )
        row_offsets = id_offsets[np.searchsorted(split_offsets, offsets)] // 4
        special_ids = np.tile([self.begin_id, self.end_id], len(texts))
        ids = np.insert(
            id_bytes.view(np.int32), np.repeat(row_offsets, 2)[1:-1], special_ids
        )
        return to_list_array(ids, row_offsets + 2 * np.arange(len(row_offsets)))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. A null list decodes to an empty string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.int64)
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.size:
            raise ValueError(f"token ids must lie between 0 and {self.size - 1}")
        row_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        is_visible = self._is_visible[ids]
        if self._model.normalizer_spec.add_dummy_prefix:
            visible_indices = np.append(np.flatnonzero(is_visible), len(ids))
            first_visible = visible_indices[
                np.searchsorted(visible_indices, row_offsets[:-1])
            ]
            ids[first_visible[first_visible < row_offsets[1:]]] += self.size
        data, offsets = to_byte_buffer(self._surfaces.take(ids))
        # Bytes separated by a control token must not combine into one character.
        run_offsets = np.union1d(row_offsets, np.flatnonzero(~is_visible))
        parts = [
            _decode_utf8(run)
            for run in to_binary_array(data, offsets[run_offsets]).to_numpy(
                zero_copy_only=False
            )
        ]
        return pc.binary_join(
            to_list_array(
                pa.array(parts, pa.string()), np.searchsorted(run_offsets, row_offsets)
            ),
            "",
        )

    def _normalized(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized texts as a byte buffer and offsets.

        The model treats its whitespace marker as a space, so both are represented as spaces in texts and pieces.
        """
        prefix = b" " * self._model.normalizer_spec.add_dummy_prefix
        marker = _SPACE_MARK.encode()
        raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return to_byte_buffer(
            pa.array(
                [text and prefix + text.replace(marker, b" ") for text in raw],
                pa.large_binary(),
            )
        )

    def _encode_with_cache(self, segments: np.ndarray) -> np.ndarray:
        """Return the token ids of each distinct segment packed as bytes, encoding only the cache misses."""
        encoded = np.fromiter(
            map(self._segment_ids.get, segments), object, len(segments)
        )
        is_miss = ~encoded.astype(bool)
        misses = segments[is_miss]
        packed = [
            array("i", ids).tobytes()
            for ids in self._encode_segments([segment.decode() for segment in misses])
        ]
        encoded[is_miss] = np.fromiter(packed, object, len(packed))
        if len(self._segment_ids) >= self.cached_segments:
            # Frequent segments tend to be cached first, so keep the older half and evict the rest.
            self._segment_ids = dict(
                islice(self._segment_ids.items(), self.cached_segments // 2)
            )
        self._segment_ids.update(
            entry
            for entry in zip(misses, packed)
            if len(entry[0]) <= MAX_CACHED_SEGMENT_LENGTH
        )
        return encoded

    def _encode_segments(self, segments: list[str]) -> Iterable[Iterable[int]]:
        get_id = self._ids.get
        split = self._encoder.split
        in_vocab = self._characters.issuperset
        return (
            (
                map(get_id, split(segment))
                if in_vocab(segment)
                else self._with_bytes(segment)
            )
            for segment in segments
        )

    def _with_bytes(self, segment: str) -> Iterator[int]:
        for in_vocab, characters in groupby(segment, self._characters.__contains__):
            run = "".join(characters)
            if in_vocab:
                yield from map(self._ids.get, self._encoder.split(run))
            else:
                yield from map(self._byte_ids.get, run.encode())

    @cached_property
    def _encoder(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(
            {
                piece: self._model.pieces[piece_id].score
                for piece, piece_id in self._ids.items()
            }
        )

    @cached_property
    def _may_cut(self) -> np.ndarray:
        """Lookup table of splittable byte pairs: the second byte starts a character and no piece contains the pair."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for piece in map(str.encode, self._ids):
            can_split[list(piece[:-1]), list(piece[1:])] = False
        return can_split.ravel()

    @cached_property
    def _is_visible(self) -> np.ndarray:
        return np.array(
            [piece.type != _PieceType.CONTROL for piece in self._model.pieces]
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The decoded bytes of every token id, followed by the variants used for the first token of a text."""

        def decode_piece(piece: _PieceType, prefix_to_strip: str) -> bytes:
            if piece.type == _PieceType.NORMAL:
                return _piece_to_text(piece).removeprefix(prefix_to_strip).encode()
            if piece.type == _PieceType.BYTE:
                return bytes([_piece_to_byte(piece)])
            return (
                self._model.trainer_spec.unk_surface.encode()
                if piece.type == _PieceType.UNKNOWN
                else b""
            )

        surfaces = [
            decode_piece(piece, prefix)
            for prefix in ("", " ")
            for piece in self._model.pieces
        ]
        return pa.array(surfaces, pa.large_binary())

    def _require_support(self) -> None:
        trainer = self._model.trainer_spec
        normalizer = self._model.normalizer_spec
        requirements = {
            "be of type BPE": trainer.model_type == TrainerSpec.BPE,
            "fall back to bytes": len(self._byte_ids) == 256,
            "have begin and end ids": min(self.begin_id, self.end_id) >= 0,
            "leave characters as they are": not normalizer.precompiled_charsmap,
            "keep white space": normalizer.escape_whitespaces
            and not normalizer.remove_extra_whitespaces,
            "put spaces before words": not trainer.treat_whitespace_as_suffix,
            "have a piece for each character of its pieces": self._characters.issuperset(
                "".join(self._ids)
            ),
            "have no user-defined or unused pieces": all(
                piece.type not in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
                for piece in self._model.pieces
            ),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"the SentencePiece model must {', '.join(unmet)}")


class CompiledPieceModel(PieceModel):
    """Produces the same ids as ``PieceModel``, but encodes cache misses with the native SentencePiece library."""

    cached_segments = 1 << 19

    def _encode_segments(self, segments: list[str]) -> Iterable[Iterable[int]]:
        return self._processor.encode(segments, num_threads=1)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        no_prefix_model = ModelProto()
        no_prefix_model.CopyFrom(self._model)
        no_prefix_model.normalizer_spec.add_dummy_prefix = False
        return SentencePieceProcessor(model_proto=no_prefix_model.SerializeToString())


def _piece_to_text(piece: _PieceType) -> str:
    return piece.piece.replace(_SPACE_MARK, " ")


def _piece_to_byte(piece: _PieceType) -> int:
    """Parse the value of a byte piece such as ``<0x0A>``."""
    return int(piece.piece[1:-1], 16)


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
