"""Tests that graph contraction preserves connected components."""

from __future__ import annotations

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm.contraction import as_stars, contract_edges
from stallbook.session import create_local_dataframe


def reference_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    labels = {node: node for edge in edges for node in edge}
    for edge in edges:
        min_label, max_label = sorted(labels[node] for node in edge)
        labels = {
            node: min_label if label == max_label else label
            for node, label in labels.items()
        }
    return {node: label for node, label in labels.items() if node != label}


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_maps_each_node_to_min_id_in_component(edges):
    star_edges = as_stars(
        pa.table(list(map(list, zip(*edges))), names=["node", "component"])
    )
    assert list(zip(*star_edges.to_pydict().values())) == sorted(
        reference_connected_components(edges).items()
    )


def test_preserves_components_across_regions(spark):
    rng = random.Random(3)
    edges = [
        (rng.randrange(300), rng.randrange(300), rng.choice([None, 1, 2, 3]))
        for _ in range(250)
    ]
    result = contract_edges(
        create_local_dataframe(spark, edges, "node long, component long, region long")
    ).collect()
    assert reference_connected_components(result) == reference_connected_components(
        [edge[:2] for edge in edges]
    )
    assert len(result) <= len(edges)
