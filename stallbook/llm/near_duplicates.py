"""Near-duplicate detection using bottom-k MinHash.

Documents with identical shingle sets collapse into one node. Each node is added to the posting lists of its rarer
sketch values, and two nodes can be linked only if they share a list. Lists are never expanded into pairs. Instead,
nodes are hashed into blocks of bounded size. Each task takes one or two blocks, counts the overlaps, filters them by
the union-sketch estimate, verifies them on the full sets, and emits at most one edge per node. There are two passes:

1. Intra-block: each block is processed independently. This connects a group of near duplicates, even a third of the
   corpus, in linear work. Edges of neighbouring blocks are contracted within tasks, avoiding most full edge scans.
2. Cross-block: lists that still span several components are resolved exactly by comparing all blocks that share them.
   Nodes with too few shingles in other components to match there are pruned first. Nodes that share most of their
   lists form a cluster, whose blocks are compared once; only lists that span several clusters are inspected.

Shared values and candidate nodes grow with the corpus, so their joins are forced to shuffle regardless of size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.bottom_k import SKETCH_SCHEMA, JaccardSimilarity
from stallbook.llm.contraction import contract_edges
from stallbook.llm.corpus import (
    document_key,
    apply_text_udf,
    pack_unique_documents,
    materialize,
    stored_meanwhile,
    unpack_rows,
)
from stallbook.operators.components import find_component_roots
from stallbook.operators.joins import lookup_join

# Average number of shingles per block. A short document counts as 1/500 of a block, which also bounds the node count.
BLOCK_SHINGLES = 1_000_000
_NODES_PER_BLOCK = 500
# Size of a region in blocks. The edges of each region are contracted in a single task.
_BLOCKS_PER_REGION = 8
# A primary list joins the cluster of a longer list if it covers this fraction of it. Affects cost only, not results.
_MIN_CLUSTER_OVERLAP = 0.25


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for every row.

    ``kept`` marks the first document of each group, ordered by ``document_key``, so a null id is kept only if the
    group has no other id. A text that is null or has no words has no shingles and forms its own group. Rows with the
    same id and text are treated as one document and get the same result.
    """
    rows = _with_group_representative(docs, similarity, block_shingles)
    is_kept = F.col("document") == F.col("first")
    return rows.select(
        "document.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return exactly one row per group, the one ``find_near_duplicate_groups`` keeps, with its original columns."""
    duplicates = (
        _with_group_representative(docs, similarity, BLOCK_SHINGLES)
        .filter("document != first")
        .select("document")
    )
    return unpack_rows(
        pack_unique_documents(docs).join(
            materialize(duplicates.distinct()), "document", "left_anti"
        )
    )


def _with_group_representative(
    docs: DataFrame, similarity: JaccardSimilarity, block_shingles: int
) -> DataFrame:
    texts = docs.select(document_key().alias("document"), "text")
    rows, nodes, postings = _build_index(texts, similarity)
    postings = _filter_cross_component_lists(
        postings.withColumn("component", F.col("node"))
    )
    primary_lists = _assign_primary_lists(postings, block_shingles)
    sets = _build_shingle_sets(
        texts, nodes.join(primary_lists.select("node"), "node"), similarity
    )

    edges = _edges(_plan_intra_block_tasks(primary_lists), sets, similarity, "region")
    components = find_component_roots(contract_edges(edges), "node", "component")
    nodes = _with_components(nodes, components)

    postings = _filter_cross_component_lists(
        materialize(_with_components(postings.drop("component"), components))
    )
    if not postings.isEmpty():
        postings = _filter_cross_component_lists(
            _prune_by_overlap_bound(postings, sets, similarity)
        )
    if not postings.isEmpty():
        edges = _edges(
            _plan_cross_block_tasks(postings, block_shingles), sets, similarity
        )
        merges = find_component_roots(edges, "node", "component").toDF(
            "component", "merged"
        )
        nodes = nodes.join(merges, "component", "left").withColumn(
            "component", F.coalesce("merged", "component")
        )

    nodes = materialize(nodes.select("digest", "document", "component"))
    representatives = lookup_join(
        nodes,
        nodes.groupBy("component").agg(F.min("document").alias("first")),
        "component",
    )
    rows = rows.join(representatives.select("digest", "first"), "digest", "left")
    return rows.select(
        "document", "n_shingles", F.coalesce("first", "document").alias("first")
    )


def _build_index(
    texts: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's shingle set ``digest``, one ``node`` per distinct set, and the inverted index postings."""
    sketches = texts.select(
        "document",
        apply_text_udf(texts, similarity.sketch_column, SKETCH_SCHEMA).alias("set"),
    )
    with stored_meanwhile(sketches.select("document", "set.*")) as rows:
        set_aggs = [F.first(name).alias(name) for name in ("n_shingles", "sketch")]
        distinct_sets = (
            rows.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("document").alias("document"), *set_aggs)
        )
        with stored_meanwhile(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        ) as nodes:
            return (
                materialize(rows.drop("sketch")),
                materialize(nodes.drop("sketch")),
                _build_posting_lists(nodes, similarity),
            )


def _build_posting_lists(nodes: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return ``value``, ``node`` and ``n_shingles`` for each sketch value that a node must be indexed under.

    Uses prefix filtering: a pair that passes the estimate shares at least m values, so its rarest shared value remains
    in both sketches after the m - 1 most frequent values are dropped from each. Boilerplate therefore produces long
    posting lists only for documents that are mostly boilerplate.
    """
    postings = nodes.select("node", F.explode("sketch").alias("value"))
    shared_values = materialize(
        postings.groupBy("value").count().filter("count > 1")
    ).hint("merge")
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "value")
    )
    ranked = (
        postings.join(shared_values, "value")
        .withColumn("rank", rank)
        .join(nodes.select("node", "n_shingles"), "node")
    )
    sketch_size = similarity.sketch_size
    is_indexed = F.col("rank") * sketch_size >= similarity.least_matches * F.least(
        "n_shingles", F.lit(sketch_size)
    )
    return materialize(ranked.filter(is_indexed).select("value", "node", "n_shingles"))


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Build full shingle sets for the given nodes only, as the sets of all documents would exceed the corpus size."""
    node_texts = texts.join(
        materialize(nodes.select("node", "document")).hint("merge"), "document"
    ).dropDuplicates(["document"])
    return materialize(
        node_texts.select(
            "node",
            apply_text_udf(node_texts, similarity.set_column, "array<long>").alias(
                "shingles"
            ),
        )
    )


def _spans_components() -> Column:
    return (F.min("component") < F.max("component")).alias("spans")


def _filter_cross_component_lists(postings: DataFrame) -> DataFrame:
    """Keep posting lists that span several components, adding each list's ``length`` and ``smallest`` set size."""
    postings = postings.select("value", "node", "n_shingles", "component")
    list_aggs = F.count("*").alias("length"), F.min("n_shingles").alias("smallest")
    list_stats = postings.groupBy("value").agg(_spans_components(), *list_aggs)
    return materialize(
        lookup_join(postings, list_stats.filter("spans").drop("spans"), "value")
    )


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _prune_by_overlap_bound(
    postings: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Drop postings whose node could not match even if one set held every shingle it shares with other components.

    This avoids comparing a million pages that share a template but otherwise differ too much to match.
    """
    node_sets = postings.select("node", "component").distinct().join(sets, "node")
    shingles = node_sets.select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        shingles.groupBy("shingle").agg(_spans_components()).filter("spans")
    )
    max_overlap = (
        lookup_join(shingles, shared_shingles, "shingle", "left_semi")
        .groupBy("node")
        .agg(F.count("*").alias("reach"))
    )
    min_union = F.col("n_shingles") + F.greatest(
        F.col("smallest") - F.col("reach"), F.lit(0)
    )
    return materialize(
        postings.join(max_overlap, "node").filter(
            100 * F.col("reach") >= similarity.percent * min_union
        )
    )


def _assign_primary_lists(postings: DataFrame, block_shingles: int) -> DataFrame:
    """Return each node's primary list (``home``) and the fraction of a block that the node fills (``load``).

    The primary list is the node's longest posting list, which has the most candidate matches.
    """
    primary_list = F.max(F.struct("length", "value"))["value"].alias("home")
    length = F.max("length").alias("home_length")
    load = F.greatest(
        F.col("n_shingles") / block_shingles, F.lit(1 / _NODES_PER_BLOCK)
    ).cast("decimal(18,6)")
    return materialize(
        postings.groupBy("node", "component", load.alias("load")).agg(
            primary_list, length
        )
    )


def _with_block_count(nodes: DataFrame, group: Column) -> DataFrame:
    """Add the ``group`` key and the number of ``blocks`` that each group needs."""
    nodes = nodes.withColumn("group", group)
    return lookup_join(
        nodes,
        nodes.groupBy("group").agg(F.ceil(F.sum("load")).cast("long").alias("blocks")),
        "group",
    )


def _block_id(salt: int) -> Column:
    return F.xxhash64(
        "group", F.lit(salt), F.pmod(F.xxhash64("node", F.lit(salt)), F.col("blocks"))
    )


def _plan_intra_block_tasks(primary_lists: DataFrame) -> DataFrame:
    """Plan one ``task`` per block. Multi-block lists are hashed with two salts so that overlapping blocks connect."""
    primary_lists = _with_block_count(primary_lists, F.col("home"))
    task_ids = F.when(
        F.col("blocks") > 1, F.array(_block_id(0), _block_id(1))
    ).otherwise(F.array(_block_id(0)))
    bucket = F.pmod(F.xxhash64("node"), F.ceil(F.col("blocks") / _BLOCKS_PER_REGION))
    region = F.when(F.col("blocks") > 1, F.xxhash64("home", bucket))
    return primary_lists.select(
        F.explode(task_ids).alias("task"), "node", "component", region.alias("region")
    )


def _cluster_primary_lists(postings: DataFrame, block_shingles: int) -> DataFrame:
    """Return the result of ``_assign_primary_lists`` with each primary list's cluster id (``family``).

    The id is that of the longest primary list it sufficiently overlaps, or else its own. Edits scatter near duplicates
    across many primary lists with mostly the same nodes; clustering regroups them.
    """
    primary_lists = _assign_primary_lists(postings, block_shingles)
    overlaps = (
        postings.select("value", "node")
        .join(primary_lists, "node")
        .groupBy("value", "home", "home_length")
        .count()
    )
    candidates = overlaps.filter(
        F.col("count") >= _MIN_CLUSTER_OVERLAP * F.col("home_length")
    )
    clusters = (
        candidates.groupBy("value")
        .agg(F.max(F.struct("home_length", "home"))["home"])
        .toDF("home", "family")
    )
    return materialize(
        lookup_join(primary_lists, clusters, "home", "left").withColumn(
            "family", F.coalesce("family", "home")
        )
    )


def _assign_blocks_by_component(postings: DataFrame, block_shingles: int) -> DataFrame:
    """Return each node's ``block`` and that block's ``size``.

    A component that needs several blocks gets dedicated ones, with its id recorded in ``sole``.
    """
    nodes = _with_block_count(
        _cluster_primary_lists(postings, block_shingles),
        F.xxhash64("family", "component"),
    )
    nodes = materialize(
        nodes.withColumn("sole", F.when(F.col("blocks") > 1, F.col("component"))).drop(
            "group", "blocks"
        )
    )
    blocks = _with_block_count(nodes, F.xxhash64("family", "sole")).withColumn(
        "block", _block_id(0)
    )
    block_size = F.count("*").over(Window.partitionBy("block"))
    return materialize(
        blocks.select(
            "node",
            "component",
            "family",
            "home_length",
            "block",
            "sole",
            block_size.alias("size"),
        )
    )


def _plan_cross_block_tasks(postings: DataFrame, block_shingles: int) -> DataFrame:
    """Plan one ``task`` per block pair in a cluster or posting list, unless both are dedicated to the same component.

    Blocks in the same cluster are compared in full and only once, no matter how many lists they share.
    """
    blocks = _assign_blocks_by_component(postings, block_shingles)
    may_link = "sole IS NULL OR NOT sole <=> other_sole"
    task_id = F.xxhash64(F.least("block", "other"), F.greatest("block", "other")).alias(
        "task"
    )
    cluster_blocks = blocks.selectExpr(
        "family", "block AS other", "sole AS other_sole"
    ).distinct()
    intra_cluster = (
        lookup_join(blocks, cluster_blocks, "family")
        .filter(may_link)
        .select(task_id, "node", "component")
    )
    cross_cluster = (
        _find_cross_cluster_pairs(postings, blocks)
        .filter(may_link)
        .select(task_id, "party")
        .distinct()
    )
    members = blocks.select(
        F.explode(F.array("block", "node")).alias("party"), "node", "component"
    )
    return intra_cluster.unionByName(
        lookup_join(cross_cluster, members, "party").drop("party").distinct()
    )


def _find_cross_cluster_pairs(postings: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pair each candidate (``party``) in a posting list with that list's blocks (``other``) from other clusters.

    A candidate is a node, or its block if at least half of the block is in the list, so a long list has one row per
    block. The cluster with the longest primary list is dominant. Its candidates are joined only to the blocks of other
    clusters, never to its own many blocks.
    """
    block_postings = postings.select("value", "node").join(blocks, "node")
    is_shared = (F.min("family") < F.max("family")).alias("is_shared")
    dominant = F.max(F.struct("home_length", "family"))["family"].alias("host")
    shared = lookup_join(
        block_postings,
        block_postings.groupBy("value").agg(is_shared, dominant).filter("is_shared"),
        "value",
    )
    use_whole_block = 2 * F.count("*").over(
        Window.partitionBy("value", "block")
    ) >= F.col("size")
    candidate_id = (
        F.when(use_whole_block, F.col("block")).otherwise(F.col("node")).alias("party")
    )
    is_secondary = (F.col("family") != F.col("host")).alias("is_guest")
    candidates = materialize(
        shared.select(
            "value", "family", "block", "sole", is_secondary, candidate_id
        ).distinct()
    )

    secondary_key = F.xxhash64("value", F.lit(True))
    dominant_key = F.xxhash64("value", F.lit(False))
    join_key = F.explode(
        F.when(F.col("is_guest"), F.array(secondary_key, dominant_key)).otherwise(
            F.array(secondary_key)
        )
    )
    other_blocks = candidates.select(join_key, "family", "block", "sole").toDF(
        "side", "other_family", "other", "other_sole"
    )
    pairs = lookup_join(
        candidates.withColumn("side", F.xxhash64("value", "is_guest")),
        other_blocks.distinct(),
        "side",
    )
    return pairs.filter("family != other_family")


def _edges(
    tasks: DataFrame, sets: DataFrame, similarity: JaccardSimilarity, *carried: str
) -> DataFrame:
    """Return an edge from each linked component (``node``) to the smallest ``component`` it connects to in a task."""

    def find_task_edges(rows: pa.Table) -> pa.Table:
        shingles = rows["shingles"].combine_chunks()
        components = rows["component"].to_numpy()
        roots = similarity.connect(
            np.split(shingles.values.to_numpy(), shingles.offsets.to_numpy())[1:-1],
            components,
        )
        edges = pa.table(
            {
                "node": components,
                "component": roots,
                **{name: rows[name] for name in carried},
            }
        )
        return edges.filter(components != roots)

    schema = ", ".join(f"{name} long" for name in ("node", "component", *carried))
    return materialize(
        tasks.join(sets, "node").groupBy("task").applyInArrow(find_task_edges, schema)
    )
