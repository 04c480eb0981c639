"""Shingle sets, bottom-k sketches, and clustering of similar sets within a single task.

A set is a sorted array of 64-bit hashes from a single hash function, and its sketch is its first k values.
The k smallest values in the union of two sketches are a random sample of the sets' union, so the fraction
present in both sketches estimates the Jaccard similarity (Broder, 1997).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from stallbook.llm.words import WordHashes, lengths_to_offsets

SKETCH_SCHEMA = "struct<n_shingles: long, digest: binary, sketch: array<long>>"

# Evaluate candidates in small batches, since the first link often makes the remaining comparisons unnecessary.
_CANDIDATE_BATCH_SIZE = 16


@dataclass(frozen=True)
class JaccardSimilarity:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Sketches only prune candidate pairs, with a false negative probability of at most ``miss_chance`` for a pair
    exactly at the threshold. A larger ``sketch_size`` prunes more pairs without changing the resulting links.
    """

    percent: int = 75
    shingle_words: int = 5
    sketch_size: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or self.shingle_words < 1
            or self.least_matches < 1
        ):
            raise ValueError(
                "percent must be 1 to 100, a shingle needs a word, and the sketch must be large enough"
            )

    @cached_property
    def least_matches(self) -> int:
        """Minimum number of values in a full union sketch that a candidate pair must share."""
        n, p = self.sketch_size, self.percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            cumulative_prob <= self.miss_chance
            for cumulative_prob in accumulate(binomial_pmf)
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        Text is ASCII-lowercased and split on ASCII whitespace. A text with at least one word but fewer than
        ``shingle_words`` produces a single shingle.
        """
        words = WordHashes.of(pc.ascii_lower(texts))
        hashes, starts = words.grams(range(self.shingle_words))
        per_doc_shingles = np.split(
            hashes, lengths_to_offsets(words.per_text(starts))[1:]
        )
        sets = []
        for doc_words, shingles in zip(
            np.split(words.hashes, lengths_to_offsets(words.per_text())[1:])[:-1],
            per_doc_shingles,
        ):
            if 0 < len(doc_words) < self.shingle_words:
                shingles = np.array([xxh3_64_intdigest(doc_words)], np.uint64)
            shingles = np.sort(shingles.view(np.int64))
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return sets

    def set_column(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.shingle_sets(texts), pa.list_(pa.int64()))

    def sketch_column(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_SCHEMA`` struct per text: the shingle count, a digest of the full set, and the sketch."""
        sets = self.shingle_sets(texts)
        fields = {
            "n_shingles": pa.array([len(shingles) for shingles in sets], pa.int64()),
            "digest": pa.array(
                [xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            ),
            "sketch": pa.array(
                [shingles[: self.sketch_size] for shingles in sets],
                pa.list_(pa.int64()),
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), names=list(fields))

    def connect(self, sets: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """Merge sets that are linked or already share a label, assigning each component its minimum label."""
        labels = labels.copy()
        sizes = np.array([min(len(shingles), self.sketch_size) for shingles in sets])
        valid_mask = np.arange(self.sketch_size) < sizes[:, None]
        sketches = np.zeros(valid_mask.shape, np.int64)
        sketches[valid_mask] = values = np.concatenate(
            [shingles[: self.sketch_size] for shingles in sets]
        )
        # Inverted index stored as concatenated posting lists: the sets containing each value, in order.
        order = np.argsort(values, kind="stable")
        postings = np.nonzero(valid_mask)[0][order]
        positions = np.argsort(order)
        list_starts = np.searchsorted(values[order], values)
        offsets = lengths_to_offsets(sizes)
        for i in range(1, len(sets)):
            span = slice(offsets[i], offsets[i + 1])
            overlaps = np.bincount(
                postings[_concat_ranges(list_starts[span], positions[span])],
                minlength=i,
            )
            candidates = np.flatnonzero(
                overlaps * self.sketch_size >= self.least_matches * sizes[i]
            )
            candidates = candidates[np.argsort(-overlaps[candidates], kind="stable")]
            while len(candidates := candidates[labels[candidates] != labels[i]]):
                batch = candidates[:_CANDIDATE_BATCH_SIZE]
                candidates = candidates[_CANDIDATE_BATCH_SIZE:]
                for j in batch[
                    self._may_be_linked(
                        values[span], sketches[batch], valid_mask[batch]
                    )
                ]:
                    if labels[j] != labels[i] and self.are_linked(sets[i], sets[j]):
                        min_label, max_label = sorted((labels[j], labels[i]))
                        labels[labels == max_label] = min_label
        return labels

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two full sets meets the threshold."""
        intersection_size = np.count_nonzero(
            left.take(np.searchsorted(left, right), mode="clip") == right
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def _may_be_linked(
        self, sketch: np.ndarray, candidates: np.ndarray, valid_mask: np.ndarray
    ) -> np.ndarray:
        """Flag the ``candidates`` whose similarity to ``sketch``, estimated from the union sketch, is high enough."""
        insertion_points = np.searchsorted(sketch, candidates, side="right")
        is_shared = valid_mask & (sketch[insertion_points - 1] == candidates)
        union_rank = insertion_points + np.cumsum(~is_shared, axis=1)
        matches = (is_shared & (union_rank <= self.sketch_size)).sum(axis=1)
        union_size = np.minimum(
            len(sketch) + (valid_mask & ~is_shared).sum(axis=1), self.sketch_size
        )
        return matches * self.sketch_size >= self.least_matches * union_size


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
