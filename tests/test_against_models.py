"""Random small multigraphs (repeats, self-loops, odd ids) against plain-Python models."""

from __future__ import annotations

import random

import pytest
from conftest import edges_df
from models import bfs_all, closed_walks, weak_components
from models import strong_components as model_strong_components

from edgeloom.operators import cycles
from edgeloom.operators.components import connected_components, strong_components
from edgeloom.operators.shaping import reverse_edges


def random_graph(seed, n=40, m=90):
    rng = random.Random(seed)
    # Ids include negatives and a word boundary (63/64) and a large offset block.
    ids = list(range(-3, n - 3)) + [63, 64, 127, 2**32, 2**32 + 1]
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(m)]
    edges += edges[:5]  # repeats
    edges += [(ids[0], ids[0]), (64, 64)]  # self-loops
    return edges


SEEDS = [1, 2, 3]


@pytest.mark.parametrize("seed", SEEDS)
def test_components_match_models(spark, seed):
    edges = random_graph(seed)
    e = edges_df(spark, edges)
    weak = {r.id: r.component for r in connected_components(e).collect()}
    assert weak == weak_components(edges)
    strong = {r.id: r.component for r in strong_components(e).collect()}
    assert strong == model_strong_components(edges)


@pytest.mark.parametrize("seed", SEEDS)
def test_closed_walks_match_model(spark, seed):
    edges = random_graph(seed, n=25, m=70)
    closing, walks = closed_walks(edges, 4)
    walker = cycles.ClosedWalks(edges_df(spark, edges))
    got = {(r.length, r.id) for r in walker.vertices(4).collect()}
    assert got == {(k, a) for k, ids in closing.items() for a in ids}
    w3 = {(r.src, r.dst) for r in walker.endpoints(3).collect()}
    assert w3 == walks[3]


@pytest.mark.parametrize("seed, sent_edges", [(4, 1000), (5, 1000), (6, 1000), (4, 0)])
def test_betweenness_matches_brandes(spark, seed, sent_edges):
    from models import betweenness as model_betweenness

    from edgeloom.operators.centrality import betweenness

    edges = random_graph(seed, n=30, m=80)
    got = {r.id: r.betweenness for r in betweenness(edges_df(spark, edges), batch_size=64, sent_edges=sent_edges).collect()}
    want = model_betweenness(edges)
    assert set(got) == set(want)
    for v, b in want.items():
        assert got[v] == pytest.approx(b, rel=1e-9, abs=1e-9)
    dist = bfs_all(edges)
    assert sum(got.values()) == pytest.approx(sum(d - 1 for d in dist.values()))


def test_keyed_walks_equal_separate_runs(spark):
    from pyspark.sql import functions as F

    edges = random_graph(11, n=30, m=90)
    bounds = [5, 12, 40]
    rows = [(b, s, d) for b in bounds for s, d in edges if s < b and d < b]
    tagged = spark.createDataFrame(rows, "bound bigint, src bigint, dst bigint")
    listed = spark.createDataFrame([(b,) for b in bounds + [-100]], "bound bigint")
    keyed = cycles.ClosedWalks(tagged, keys=["bound"]).counts(4, key_values=listed)
    got = {(r.bound, r.length): r.num_vertices for r in keyed.collect()}
    for b in bounds:
        closing, _ = closed_walks([(s, d) for s, d in edges if s < b and d < b], 4)
        for k in range(2, 5):
            assert got[(b, k)] == len(closing[k])
    assert all(got[(-100, k)] == 0 for k in range(2, 5))
    assert tagged.where(F.col("bound") == 5).count() == sum(1 for s, d in edges if s < 5 and d < 5)
