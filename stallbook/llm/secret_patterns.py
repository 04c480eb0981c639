"""Pattern-based detection of potential credentials in text."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
# Any other long token is a candidate of this kind if it mixes lowercase, uppercase and digits like a generated key.
OPAQUE_KIND = "opaque"
_LONG_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}")
_CHARACTER_RUN_PATTERN = re.compile(r"([a-z]+)|([A-Z]+)|([0-9]+)")

# Matches every text that the full patterns could match; Arrow evaluates it much faster than Python runs them.
_PREFILTER_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA|[A-Za-z0-9+/_-]{24}"""
# Substrings that indicate a placeholder value.
_PLACEHOLDER_PATTERN = re.compile(
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|passw|xxxx|12345678"
)
_MIN_ENTROPY_BITS = 2.5

CANDIDATES_SCHEMA = "array<struct<start: long, value_start: long, end: long, kind: string, digest: binary, looks_live: boolean>>"
_OFFSET_FIELDS = dict.fromkeys(("start", "value_start", "end"), pa.int64())
_CANDIDATE_ARROW_TYPE = pa.struct(
    {
        **_OFFSET_FIELDS,
        "kind": pa.string(),
        "digest": pa.binary(),
        "looks_live": pa.bool_(),
    }
)


def find_candidates(texts: pa.Array) -> pa.Array:
    """Return the candidate secrets in each text. Each holds a digest so that the plaintext secret is never stored."""
    candidates: list[list[tuple]] = [[]] * len(texts)
    for index in np.flatnonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    ):
        text = texts[index].as_py()
        candidates[index] = [
            (
                start,
                value_start,
                end,
                kind,
                _hash_secret(text[value_start:end]),
                _looks_live(text[value_start:end]),
            )
            for kind, start, value_start, end in _iter_match_spans(text)
        ]
    return pa.array(candidates, pa.list_(_CANDIDATE_ARROW_TYPE))


def _hash_secret(secret: str) -> bytes:
    return hashlib.sha256(secret.encode()).digest()[:16]


def _iter_match_spans(text: str) -> Iterator[tuple[str, int, int, int]]:
    """Yield (kind, match start, secret start, end) for each match. The match and the secret end at the same offset."""
    is_matched = np.zeros(len(text), bool)
    for kind, (pattern, min_length) in BASE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            start, end = match.span(match.lastindex)
            if end - start >= min_length:
                is_matched[start:end] = True
                yield kind, match.start(), start, end
    for match in _LONG_TOKEN_PATTERN.finditer(text):
        if (
            _looks_generated(match[0])
            and not is_matched[match.start() : match.end()].any()
        ):
            yield OPAQUE_KIND, match.start(), *match.span()


def _looks_generated(token: str) -> bool:
    """Return whether the token looks randomly generated.

    Random keys switch between lowercase, uppercase and digits about every other character; names and paths don't.
    """
    run_classes = [run.lastindex for run in _CHARACTER_RUN_PATTERN.finditer(token)]
    return len(set(run_classes)) == 3 and len(run_classes) >= 0.45 * len(token)


def _looks_live(secret: str) -> bool:
    probabilities = [count / len(secret) for count in Counter(secret).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= _MIN_ENTROPY_BITS and not _PLACEHOLDER_PATTERN.search(secret)
