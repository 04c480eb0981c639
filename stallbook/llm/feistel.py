"""A keyed permutation of an arbitrary range ``[0, size)``, computed per row without a lookup table or a sort.

Based on Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002). A Feistel network permutes the range rounded
up to a perfect square, and is reapplied to out-of-range results until they fall within the range (cycle-walking).
The round function is a fast hash, so the permutation shuffles well but is not cryptographically secure.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of the integers in ``[0, size)``, seeded by ``key``."""

    size: int
    key: int = 0

    def forward(self, index: Column) -> Column:
        def apply_round(value: Column, round_no: Column) -> Column:
            left, right = self._halves(value)
            return right * self._side + F.pmod(
                left + self._scramble(right, round_no), self._side
            )

        return self._walk(index, list(range(ROUNDS)), apply_round)

    def backward(self, index: Column) -> Column:
        """Apply the inverse of ``forward``."""

        def invert_round(value: Column, round_no: Column) -> Column:
            left, right = self._halves(value)
            return (
                F.pmod(right - self._scramble(left, round_no), self._side) * self._side
                + left
            )

        return self._walk(index, list(reversed(range(ROUNDS))), invert_round)

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    def _halves(self, value: Column) -> tuple[Column, Column]:
        return F.call_function("div", value, F.lit(self._side)), value % self._side

    def _scramble(self, half: Column, round_no: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.key).cast("long"), round_no, half), self._side
        )

    def _walk(
        self,
        index: Column,
        rounds: list[int],
        apply_round: Callable[[Column, Column], Column],
    ) -> Column:
        def permute(value: Column) -> Column:
            return F.aggregate(F.lit(rounds), value, apply_round)

        # Cycle-walking visits each out-of-range value at most once, which bounds the number of extra passes.
        extra_passes = F.array_repeat(F.lit(0), self._side**2 - self.size)
        initial = permute(index.cast("long"))
        walked = F.aggregate(
            extra_passes,
            initial,
            lambda acc, _: F.when(acc < self.size, acc).otherwise(permute(acc)),
        )
        return F.when(initial < self.size, initial).otherwise(walked)
