"""Mergeable sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a 0.8% standard error in at most 16 kB, with negligible error at low cardinality.
REGISTER_BITS = 14


def build_hll_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column into a HyperLogLog sketch.

    Values are hashed first because the sketch doesn't support decimals or doubles and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), REGISTER_BITS
    )
