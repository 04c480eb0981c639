"""Journals: append-only tables whose rows carry the step (a feed line or a batch) that added them.

An incremental job first journals a step's input and then folds the journal's unseen steps into its
result. Each of the two tables commits the last step it holds together with its rows, so the job can
stop anywhere and start again without losing or doubling a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.scratch import materialize
from stallbook.sources.tables import Table
from stallbook.sources.warehouse import Warehouse


def filter_after_step(rows: DataFrame, step_column: str, done: int | None) -> DataFrame:
    """The rows beyond step ``done``, or all if none is done. Parquet statistics skip the earlier files."""
    return rows if done is None else rows.filter(F.col(step_column) > done)


def append_with_new_key_flag(
    warehouse: Warehouse,
    journal: Table,
    rows: DataFrame,
    keys: Sequence[str],
    step_column: str,
    step: int,
) -> None:
    """Append ``rows``, one per key, setting ``is_new`` on those whose key the journal has never held.

    Counting ``is_new`` is an exact distinct count that can be kept up step by step. The journal's
    ``lookup_by`` must be one of the keys.
    """
    if warehouse.exists(journal):
        rows = materialize(rows)
        seen = (
            warehouse.lookup(journal, rows)
            .filter("is_new")
            .select(F.struct(*keys).alias("_seen"))
        )
        matched = rows.join(seen, F.struct(*keys) == F.col("_seen"), "left")
        marked = matched.withColumn("is_new", F.isnull("_seen")).drop("_seen")
    else:
        marked = rows.withColumn("is_new", F.lit(True))
    warehouse.append(
        journal,
        marked.withColumn(step_column, F.lit(step).cast("bigint")),
        {step_column: step},
    )
