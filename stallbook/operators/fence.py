"""An optimizer barrier that keeps expensive expressions from being inlined into downstream steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows behind a barrier that blocks predicate pushdown and sort elimination.

    Spark pushes a filter below a projection by inlining the projected expressions once per reference,
    which repeats expensive work such as text parsing. It also eliminates a sort followed by another.
    Neither optimization crosses a generator.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
