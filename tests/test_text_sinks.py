"""The text that the sinks write, and stored lists turned back into edges."""

from __future__ import annotations

import pytest
from conftest import edges_df

from edgeloom.operators import shaping

DISTANCES = "src bigint, dst bigint, distance bigint"


def test_lists_become_edges_again(spark):
    edges = [(1, 2), (1, 2), (1, 3), (2, 2), (2**33, 1)]
    back = shaping.adjacency_to_edges(shaping.adjacency_list(edges_df(spark, edges)))
    assert sorted(tuple(r) for r in back.collect()) == sorted((*e, 1) for e in edges)
    none = spark.createDataFrame([(5, [])], "id bigint, neighbors array<bigint>")
    assert shaping.adjacency_to_edges(none).isEmpty()
