"""Find the keys at given ranks without sorting or shuffling the table.

Based on Floyd and Rivest, "Expected Time Bounds for Selection" (CACM 1975). A sample provides boundaries
likely to bracket each rank, and exact counts identify the buckets that contain the ranks. Only those
buckets, about 5% of the table, are searched further, until few enough keys remain to sort. Sampling
affects only performance, never the result. Multiple orderings share each pass.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.scratch import materialize

# Target sample size, and therefore roughly the maximum number of keys a task sorts per ordering.
SORTED_KEYS = 50_000


class _SearchState(NamedTuple):
    """The number of remaining candidate keys for an ordering, and the target ranks among them."""

    size: int
    places: Sequence[int]

    def shares_around_places(self) -> list[float]:
        # Three standard errors of a sample proportion, capped so that the ranges do not meet.
        margin = min(1.5 / math.sqrt(SORTED_KEYS), 0.25 / len(self.places))
        return [
            rank / self.size + sign * margin for rank in self.places for sign in (-1, 1)
        ]

    def shares_at_places(self) -> list[float]:
        return [(rank + 0.5) / self.size for rank in self.places]


def find_keys_at_ranks(
    rows: DataFrame, row_count: int, key: Column, ranks: Sequence[int]
) -> list[Column]:
    """Return the values of a unique ``sort_key`` at the ascending, 0-based ``ranks`` as literals."""
    return find_keys_at_ranks_by_ordering(rows, row_count, {"key": key}, ranks)["key"]


def find_keys_at_ranks_by_ordering(
    rows: DataFrame,
    row_count: int,
    orderings: Mapping[str, Column],
    ranks: Sequence[int],
) -> dict[str, list[Column]]:
    """Like ``find_keys_at_ranks``, for multiple named orderings with no additional passes."""
    if not ranks:
        return {name: [] for name in orderings}
    keys_df = rows.select(*[key.alias(name) for name, key in orderings.items()])
    searches = dict.fromkeys(orderings, _SearchState(row_count, ranks))
    while pending := {
        name: search for name, search in searches.items() if search.size > SORTED_KEYS
    }:
        keys_df, narrowed = _narrow_searches(keys_df, pending)
        searches |= narrowed
        if any(search.size > SORTED_KEYS for search in narrowed.values()):
            keys_df = materialize(keys_df)
    return _find_quantile_keys(
        keys_df, {name: search.shares_at_places() for name, search in searches.items()}
    )


def bucket_index(key: Column, boundaries: Sequence[Column], offset: int = 0) -> Column:
    """Count the ascending ``boundaries`` that are less than or equal to ``key``, using binary search."""
    if not boundaries:
        return F.lit(offset)
    middle = len(boundaries) // 2
    lower = bucket_index(key, boundaries[:middle], offset)
    upper = bucket_index(key, boundaries[middle + 1 :], offset + middle + 1)
    return F.when(key < boundaries[middle], lower).otherwise(upper)


def _narrow_searches(
    keys_df: DataFrame, searches: Mapping[str, _SearchState]
) -> tuple[DataFrame, dict[str, _SearchState]]:
    """Restrict each searched column to the buckets that contain a target rank."""
    sample_filters = {
        name: F.rand(search.size) < SORTED_KEYS / search.size
        for name, search in searches.items()
    }
    quantiles = {
        name: search.shares_around_places() for name, search in searches.items()
    }
    boundaries = _find_quantile_keys(
        _mask_and_filter_keys(keys_df.select(*searches), sample_filters), quantiles
    )
    buckets = {
        name: F.when(F.isnotnull(name), bucket_index(F.col(name), boundaries[name]))
        for name in searches
    }
    buckets_df = keys_df.select(
        F.posexplode(F.array(*buckets.values())).alias("ordering", "stretch")
    )
    counts = buckets_df.dropna().groupBy("ordering", "stretch").count().collect()
    bucket_filters, narrowed = {}, {}
    for index, (name, search) in enumerate(searches.items()):
        bucket_sizes = {
            bucket: size for ordering, bucket, size in counts if ordering == index
        }
        selected_buckets, ranks = _find_buckets_for_ranks(search.places, bucket_sizes)
        bucket_filters[name], narrowed[name] = buckets[name].isin(
            *selected_buckets
        ), _SearchState(sum(selected_buckets.values()), ranks)
        if narrowed[name].size == search.size:
            raise ValueError("the key has ties; end it with a unique column")
    return _mask_and_filter_keys(keys_df, bucket_filters), narrowed


def _mask_and_filter_keys(
    keys_df: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Set each named key to null where its condition fails, then drop all-null rows."""
    masked_df = keys_df.withColumns(
        {name: F.when(condition, F.col(name)) for name, condition in conditions.items()}
    )
    return masked_df.dropna("all")


def _find_quantile_keys(
    keys_df: DataFrame, quantiles: Mapping[str, Sequence[float]]
) -> dict[str, list[Column]]:
    """Return each column's keys at its quantiles in [0, 1), in ascending order. ``keys_df`` must be small."""

    def select_quantiles(name: str) -> Column:
        indexes = [
            (F.size(name) * quantile).cast("int")
            for quantile in sorted(quantiles[name])
            if 0 <= quantile < 1
        ]
        return F.array(*[F.get(name, index) for index in indexes]).alias(name)

    sorted_keys = keys_df.agg(
        *[F.sort_array(F.collect_list(name)).alias(name) for name in quantiles]
    )
    quantile_keys = sorted_keys.select(*map(select_quantiles, quantiles)).first()
    dtypes = dict(keys_df.dtypes)
    return {
        name: [
            F.struct(*map(F.lit, key)).cast(dtypes[name]) for key in quantile_keys[name]
        ]
        for name in quantiles
    }


def _find_buckets_for_ranks(
    ranks: Sequence[int], bucket_sizes: Mapping[int, int]
) -> tuple[dict[int, int], list[int]]:
    """Return the sizes of the buckets containing ``ranks``, and the adjusted ranks after dropping other buckets."""
    selected_buckets, adjusted_ranks, start, dropped_count = {}, [], 0, 0
    for bucket, size in sorted(bucket_sizes.items()):
        if bucket_ranks := [
            rank - dropped_count for rank in ranks if start <= rank < start + size
        ]:
            selected_buckets[bucket] = size
            adjusted_ranks += bucket_ranks
        else:
            dropped_count += size
        start += size
    return selected_buckets, adjusted_ranks
