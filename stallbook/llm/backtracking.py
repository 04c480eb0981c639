"""Backtracking byte-pair encoding (BPE) that avoids replaying merges over the whole text.

A token sequence is a valid encoding if and only if re-encoding each adjacent pair from its characters yields
the same two tokens. This allows a left-to-right search: try the longest token first, then successively shorter
ones, and backtrack when none is compatible with the previous token. Each prefix of a text has a unique
encoding, so failed positions are never retried and the search runs in linear time.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Mapping
from functools import lru_cache
from itertools import starmap

import ahocorasick

PAIR_CACHE_SIZE = 1 << 18


class BacktrackingEncoder:
    """BPE tokenizer equivalent to repeatedly merging the highest-scoring adjacent pair, leftmost first on ties."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        # Tokens are added reversed, so a match's end in the reversed text gives its start in the original text.
        self._matches = ahocorasick.Automaton()
        self._shorter: dict[str, str] = {}
        for token in scores:
            self._matches.add_word(token[::-1], token)
            prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
            self._shorter[token] = next(filter(scores.__contains__, prefixes), "")
        self._matches.make_automaton()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._survive_merging)

    def split(self, text: str) -> list[str]:
        """Split ``text`` into tokens. Every character must itself be in the vocabulary."""
        text_length = len(text)
        is_compatible = self._compatible
        longest_prefix = self._shorter
        # The longest match at each position comes first, so setdefault keeps it. The deque only consumes the iterator.
        longest_match: dict[int, str] = {}
        deque(
            starmap(longest_match.setdefault, self._matches.iter(text[::-1])), maxlen=0
        )
        failed_bitset = bytearray(text_length // 8 + 1)
        tokens = [""]
        position = 0
        token = longest_match.get(text_length - 1)
        while position < text_length:
            end = position + len(token)
            if not token:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                position -= len(tokens[-1])
                token = longest_prefix[tokens.pop()]
            elif not failed_bitset[end >> 3] >> (end & 7) & 1 and is_compatible(
                tokens[-1], token
            ):
                tokens.append(token)
                position = end
                token = longest_match.get(text_length - 1 - end)
            else:
                token = longest_prefix[token]
        return tokens[1:]

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check that re-encoding ``left + right`` yields the same tokens. ``left`` is empty at the start of a text."""
        get_score = self._scores.get
        parts = list(left + right)
        while len(parts) > 1:
            scores = [
                get_score(pair, -math.inf)
                for pair in map(str.__add__, parts, parts[1:])
            ]
            best_idx = scores.index(max(scores))
            if scores[best_idx] == -math.inf:
                break
            parts[best_idx : best_idx + 2] = [parts[best_idx] + parts[best_idx + 1]]
        return parts == ([left, right] if left else [right])
