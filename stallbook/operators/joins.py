"""Joins that preserve parallelism when join keys are skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.session import get_shuffle_partitions

# Salt keys with at least HOT_KEY_ROWS rows, estimated by sampling. Tables under SMALL_TABLE_BYTES need no salting.
HOT_KEY_ROWS = 50_000
SMALL_TABLE_BYTES = 8 * 2**20
_SAMPLE_FRACTION = 0.002
_MAX_HOT_KEYS = 100

# Maximum number of keys to push down as a scan filter. Larger lookups use a join.
MAX_PUSHDOWN_KEYS = 256


def lookup_join(
    rows: DataFrame, per_key: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to an aggregate with one or a few rows per ``key``.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come directly
    from a shuffle. An aggregate does not: the join would reuse its partitioning and send the whole hot
    key to one task. Rewriting the key as ``greatest(key, key)`` preserves its value but forces a
    separate shuffle of the small, aggregated side, which enables the split. Spark still decides
    whether to broadcast that side instead, based on its size.
    """
    return rows.join(per_key.withColumn(key, F.greatest(key, key)), key, how)


def find_hot_keys(rows: DataFrame, key: str) -> dict[str, int]:
    """Return the most frequent hot keys of a string column, each mapped to its number of salt buckets.

    AQE detects skew by size in bytes, but duplicate rows can compress a hundredfold, so this uses row
    counts. Sampling affects only how a join is distributed across tasks, never its result.
    """
    if (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        < SMALL_TABLE_BYTES
    ):
        return {}
    sample_counts = (
        rows.select(key).dropna().sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    num_splits = F.floor(F.col("count") / (_SAMPLE_FRACTION * HOT_KEY_ROWS))
    hot = (
        sample_counts.filter(num_splits > 0)
        .orderBy(F.desc("count"), key)
        .limit(_MAX_HOT_KEYS)
        .select(key, num_splits)
        .collect()
    )
    # Salt buckets hash to arbitrary partitions, so use several per split to balance the load.
    return {
        value: 4 * min(num_splits, get_shuffle_partitions(rows.sparkSession))
        for value, num_splits in hot
    }


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    hot: Mapping[str, int],
    row_id_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join with the ``hot`` keys of ``rows`` salted by ``row_id_col``, replicating their ``other`` rows per salt.

    ``hot`` comes from ``find_hot_keys``. Other keys are left unsalted and partitioned as in a regular join.
    """
    num_salts = F.create_map(*[F.lit(entry) for pair in hot.items() for entry in pair])[
        F.col(key)
    ]

    def build_salted_key(salt: Column) -> Column:
        return F.coalesce(F.concat(F.col(key), F.lit("\0"), salt.cast("string")), key)

    left = rows.withColumn(
        "_salted", build_salted_key(F.pmod(F.xxhash64(row_id_col), num_salts))
    )
    right = other.withColumn(
        "_part", F.explode_outer(F.sequence(F.lit(0), num_salts - 1))
    )
    right = right.withColumn("_salted", build_salted_key(F.col("_part"))).drop(
        key, "_part"
    )
    return left.join(right, "_salted", how).drop("_salted")


def push_down_key_filter(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """If ``lookup_df`` has few keys, filter ``rows`` by them with a predicate that can use the Parquet page index."""
    keys = [
        row[key] for row in lookup_df.select(key).distinct().take(MAX_PUSHDOWN_KEYS + 1)
    ]
    return (
        rows.filter(_equals_any(F.col(key), keys))
        if len(keys) <= MAX_PUSHDOWN_KEYS
        else rows
    )


def _equals_any(key: Column, values: Sequence[object]) -> Column:
    """Build an OR of equality predicates, since Parquet would check only the min/max range of a long ``IN`` list."""
    if len(values) > 1:
        return _equals_any(key, values[::2]) | _equals_any(key, values[1::2])
    return key.eqNullSafe(values[0]) if values else F.lit(False)


def semi_join(rows: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Return the ``rows`` with a null-safe key match in ``lookup_df``. A small ``lookup_df`` avoids the shuffle."""
    lookup_keys = lookup_df.select(
        *[F.col(key).alias(f"_wanted_{key}") for key in keys]
    ).distinct()
    return rows.join(
        lookup_keys,
        [F.col(key).eqNullSafe(F.col(f"_wanted_{key}")) for key in keys],
        "left_semi",
    )
