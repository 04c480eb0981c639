"""Batched computation of the text statistics used by the quality rules."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from stallbook.llm.corpus import WHITESPACE, WORD_PATTERN
from stallbook.llm.words import (
    WordHashes,
    to_byte_buffer,
    combine_hashes,
    get_parent_indices,
)

SYMBOLS = "#*$%&|<>"

# These classes are ASCII-only, so they can be counted directly from the UTF-8 bytes.
_CHARACTER_CLASSES = {
    "n_symbols": SYMBOLS,
    "n_punctuation": "".join(sorted(set(string.punctuation) - set(SYMBOLS))),
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
STATISTIC_NAMES = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
STATISTICS_SCHEMA = f"struct<{', '.join(f'{name}: long' for name in STATISTIC_NAMES)}>"


def text_statistics(texts: pa.Array) -> pa.Array:
    """Compute the counts in ``STATISTIC_NAMES`` for each text.

    ``word_chars`` counts code points in words. ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram that repeats within the text.
    """
    words = WordHashes.of(texts)
    data, offsets = to_byte_buffer(texts)
    byte_counts = np.zeros((len(texts), 256), np.int64)
    for text_idx, (start, end) in enumerate(zip(offsets, offsets[1:])):
        byte_counts[text_idx] = np.bincount(data[start:end], minlength=256)

    def count_characters(characters: str) -> np.ndarray:
        return byte_counts[:, list(characters.encode())].sum(axis=1)

    word_chars = pc.utf8_length(texts).to_numpy() - count_characters(WHITESPACE)
    class_counts = map(count_characters, _CHARACTER_CLASSES.values())
    columns = [
        words.per_text(),
        word_chars,
        *class_counts,
        *_count_lines(texts),
        _count_repeated_words(words),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in columns], names=STATISTIC_NAMES
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    has_word = pc.match_substring_regex(lines, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    text_idx = get_parent_indices(line_lists)[has_word]
    line_codes = lines.dictionary_encode().indices.to_numpy()[has_word]
    is_duplicate = pd.Series(text_idx << 32 | line_codes).duplicated().to_numpy()
    return np.bincount(text_idx, minlength=len(texts)), np.bincount(
        text_idx[is_duplicate], minlength=len(texts)
    )


def _count_repeated_words(words: WordHashes) -> np.ndarray:
    hashes, starts = words.grams((0, 1, 2))
    repeat_starts = starts[
        pd.Series(combine_hashes(words.text_no[starts], hashes))
        .duplicated(keep=False)
        .to_numpy()
    ]
    is_covered = np.zeros(len(words.hashes), bool)
    is_covered[
        np.concatenate([repeat_starts, repeat_starts + 1, repeat_starts + 2])
    ] = True
    return words.per_text(is_covered)
