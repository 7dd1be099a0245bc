"""Small named graphs with known distances, diameters, rounds and closed-walk counts."""

from __future__ import annotations

import pytest
from conftest import edges_df

from edgeloom.operators import cycles

TOY = [(0, 1), (0, 2), (1, 2), (1, 3), (2, 1), (2, 3), (4, 5), (5, 6), (6, 4), (6, 7)]
K4 = [(a, b) for a in range(1, 5) for b in range(1, 5) if a != b]

# name: (edges, pairs, diameter row or None, rounds, (c2, c3, c4), (total, max size))
CASES = {
    "toy": (TOY, 16, (4, 7, 3), 3, (2, 3, 0), (0, 3)),
    "ring4": ([(1, 2), (2, 3), (3, 4), (4, 1)], 12, (1, 4, 3), 3, (0, 0, 4), (1, 4)),
    "k4": (K4, 12, (1, 2, 1), 1, (4, 4, 4), (1, 4)),
    "bipath": ([(1, 2), (2, 1), (2, 3), (3, 2)], 6, (1, 3, 2), 2, (3, 0, 2), (0, 4)),
    "loop": ([(1, 1)], 0, None, 1, (1, 0, 0), (0, 2)),
    "loop2": ([(1, 1), (1, 2), (2, 1)], 2, (1, 2, 1), 1, (2, 2, 1), (0, 4)),
    "dupchain": ([(1, 2), (1, 2), (1, 2), (2, 3), (3, 4)], 6, (1, 4, 3), 3, (0, 0, 0), (0, 0)),
    "loopchain": ([(1, 1), (2, 2), (1, 2), (2, 3), (3, 4)], 6, (1, 4, 3), 3, (2, 0, 0), (0, 2)),
    "dag": ([(1, 2), (1, 3), (2, 4), (3, 4)], 5, (1, 4, 2), 2, (0, 0, 0), (0, 0)),
    "ids": ([(2, 10), (10, 9), (9, 2)], 6, (2, 9, 2), 2, (0, 3, 0), (0, 3)),
    "empty": ([], 0, None, 1, (0, 0, 0), (0, 0)),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_closed_walks_of_named_graph(spark, name):
    edges, _, _, _, counts, report = CASES[name]
    e = edges_df(spark, edges)
    got = {r.length: r.num_vertices for r in cycles.closed_walk_counts(e, 4).collect()}
    assert (got[2], got[3], got[4]) == counts
    rep = cycles.cycle_report(e, 4).collect()[0]
    assert (rep.total_cycles, rep.max_cycle_size, rep.cycle_length) == report + (4,)
