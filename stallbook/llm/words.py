"""Represent the words in a batch of texts as flat NumPy arrays to avoid per-word Python loops."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio: an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(NamedTuple):
    """The 64-bit hash and source text index of every word, in input order."""

    hashes: np.ndarray
    text_no: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> WordHashes:
        """Split texts on ASCII whitespace and hash the words."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> WordHashes:
        """Hash the words of pre-tokenized texts, skipping empty strings."""
        words = lists.flatten()
        encoded = words.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        return cls(
            hashes[encoded.indices.to_numpy()[is_nonempty]],
            get_parent_indices(lists)[is_nonempty],
            len(lists),
        )

    def grams(self, offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Hash the n-grams defined by the word ``offsets``, excluding any that cross a text boundary.

        ``(0, 1, 2)`` gives trigrams and ``(0, 2)`` skip-grams. Returns the hashes and each n-gram's start index.
        """
        max_offset = offsets[-1]
        count = max(len(self.hashes) - max_offset, 0)
        hashes = np.zeros(count, np.uint64)
        for offset in offsets:
            hashes = combine_hashes(
                hashes + np.uint64(offset), self.hashes[offset : offset + count]
            )
        starts = np.flatnonzero(
            self.text_no[:count] == self.text_no[max_offset : max_offset + count]
        )
        return hashes[starts], starts

    def per_text(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the selected words in each text."""
        return np.bincount(self.text_no[selection], minlength=self.n_texts)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of elements. ``right`` must already contain hashes."""
    mixed = left.astype(np.uint64, copy=False) * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed * _HASH_MULTIPLIER + right


def get_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with its value offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
