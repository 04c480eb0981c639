"""Exact ``ntile`` for tables and groups that are too large to sort in one task.

The input is read several times, so pass a stored or materialized table. Orderings must be ``sort_key``
values without ties.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.operators.running_totals import with_running_totals
from stallbook.operators.selection import bucket_index, find_keys_at_ranks_by_ordering
from stallbook.scratch import materialize

# Groups with at most this many rows use a regular window function.
SMALL_GROUP_ROWS = 250_000


def with_ntiles(
    rows: DataFrame, orderings: Mapping[str, Column], num_tiles: int
) -> DataFrame:
    """Add ``ntile(num_tiles)`` over the whole table for each named ordering.

    Avoids sorting or shuffling the table by finding the first key of each tile, then comparing
    every row with those boundaries.
    """
    row_count = rows.count()
    tile_size, remainder = divmod(row_count, num_tiles)
    start_ranks = [
        tile * tile_size + min(tile, remainder)
        for tile in range(1, min(num_tiles, row_count))
    ]
    boundaries = find_keys_at_ranks_by_ordering(rows, row_count, orderings, start_ranks)
    return rows.withColumns(dict(orderings)).withColumns(
        {
            name: (bucket_index(F.col(name), keys) + 1).cast("bigint")
            for name, keys in boundaries.items()
        }
    )


def with_group_ntiles(
    rows: DataFrame, orderings: Mapping[str, Column], num_tiles: int, group: str
) -> DataFrame:
    """Add ``ntile(num_tiles)`` within each group for each named ordering.

    Group sizes are counted first. Small groups (usually all of them) share one shuffle across all orderings.
    """
    group_sizes = rows.groupBy(F.col(group).alias("_large")).count()
    large_groups = materialize(
        group_sizes.filter(F.col("count") > SMALL_GROUP_ROWS).select("_large")
    )
    window_ntiles = {
        name: F.ntile(num_tiles)
        .over(Window.partitionBy(group).orderBy(key))
        .cast("bigint")
        for name, key in orderings.items()
    }
    if large_groups.isEmpty():
        return rows.withColumns(window_ntiles)

    is_large_group = F.col(group).eqNullSafe(F.col("_large"))
    tile_size = F.expr(f"_place_total div {num_tiles}")
    remainder = F.col("_place_total") % num_tiles
    boundary_flags = [
        F.col("_place") > tile * tile_size + F.least(F.lit(tile), remainder)
        for tile in range(num_tiles)
    ]
    large_group_rows = rows.join(large_groups, is_large_group, "left_semi")
    for name, key in orderings.items():
        ranked_df = with_running_totals(
            large_group_rows, key, {"_place": F.lit(1)}, [group]
        )
        large_group_rows = ranked_df.withColumn(
            name, sum(flag.cast("bigint") for flag in boundary_flags)
        ).drop("_place", "_place_total")
    return (
        rows.join(large_groups, is_large_group, "left_anti")
        .withColumns(window_ntiles)
        .unionByName(large_group_rows)
    )
