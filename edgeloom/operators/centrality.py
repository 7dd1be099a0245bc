"""Betweenness centrality by Brandes' algorithm.

A graph of at most ``SENT_EDGES`` distinct edges is sent to every task, and the sources are dealt out:
each task searches from its own and returns one sum per vertex. Larger graphs are searched as
breadth-first levels of DataFrames, as follows.

For a batch of sources a packed fewest-hop search first fixes every reached vertex's
distance; the forward pass then counts, level by level, each vertex's shortest paths
``sigma`` (a sum over its predecessors on the previous level). The backward pass runs from
the deepest level up:

    delta(s, v) = sum over edges v -> w with w one level deeper of
                  sigma(s, v) / sigma(s, w) * (1 + delta(s, w))

and a vertex's betweenness is the sum of ``delta(s, v)`` over all sources ``s != v``.
Every level is written to the work folder. Sources are processed in batches of a fixed
size, numbered with distributed positions, so the state held at once is bounded by
``batch size x vertices`` whatever the graph's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.bits import member_ids
from edgeloom.operators.ordering import with_positions
from edgeloom.operators.reach import hop_search
from edgeloom.operators.shaping import simple_edges
from edgeloom.storage import new_work_dir, read_if_exists, write_table

#: Most edges of a graph that is sent to every task, at 8 bytes each both ways round.
SENT_EDGES = 10_000_000


def source_dependencies(source: int, first: np.ndarray, targets: np.ndarray, total: np.ndarray) -> None:
    """Adds to ``total`` the source's summed shares of shortest paths over each vertex.

    Vertex v's edges lead to ``targets[first[v]:first[v + 1]]``.
    """
    n = len(first) - 1
    level, paths = np.full(n, -1, np.int32), np.zeros(n)
    level[source], paths[source] = 0, 1
    frontier, steps = np.array([source]), []
    while len(frontier):
        length = first[frontier + 1] - first[frontier]
        start = np.repeat(frontier, length)
        end = targets[np.arange(len(start)) + np.repeat(first[frontier] - np.cumsum(length) + length, length)]
        fresh = level[end] < 0
        start, end = start[fresh], end[fresh]
        level[end] = len(steps) + 1
        frontier = np.flatnonzero(level == len(steps) + 1) if len(end) > n // 8 else np.unique(end)
        paths += np.bincount(end, paths[start], n) if len(end) else 0
        steps.append((start, end))
    share = np.zeros(n)
    for start, end in reversed(steps):
        if len(end):
            share += np.bincount(start, paths[start] / paths[end] * (1 + share[end]), n)
    share[source] = 0
    total += share


def _searched_in_tasks(graph: DataFrame) -> DataFrame:
    """``v, dep`` summed over all sources, for a graph that fits every task."""
    spark = graph.sparkSession
    edges = graph.toPandas()
    ids, places = np.unique(edges[["src", "dst"]].to_numpy(np.int64), return_inverse=True)
    src, dst = places.reshape(-1, 2).T
    order = np.argsort(src, kind="stable")
    first = np.searchsorted(src[order], np.arange(len(ids) + 1))
    sent = spark.sparkContext.broadcast((ids, first, dst[order].astype(np.int32)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, first, targets = sent.value
        total = np.zeros(len(ids))
        for batch in batches:
            for source in batch["id"]:
                source_dependencies(source, first, targets, total)
        inner = np.flatnonzero(total)
        yield pd.DataFrame({"v": ids[inner], "dep": total[inner]})

    tasks = 4 * spark.sparkContext.defaultParallelism
    return spark.range(0, len(ids), 1, tasks).mapInPandas(search, "v bigint, dep double")


def _batch_dependencies(graph: DataFrame, sources: DataFrame, work_dir: str) -> DataFrame:
    """``v, dep``: the summed dependencies of one batch of sources on each vertex."""
    spark = graph.sparkSession
    # The packed search fixes every pair's level; each forward step then only has to meet
    # that level's pairs, instead of checking candidates against all earlier levels.
    search = hop_search(graph, f"{work_dir}/search", sources=sources)
    levels = [write_table(sources.select(F.col("id").alias("s"), F.col("id").alias("v"),
                                         F.lit(1.0).alias("sigma")), f"{work_dir}/level-0")]
    for d in range(1, search.max_distance + 1):
        at_d = search.level(d).select(
            F.explode(member_ids(F.col("word"), F.col("bits"))).alias("s"), "v"
        ).hint("merge")  # Spark sizes these pairs by the packed rows, and would broadcast them
        frontier = levels[-1]
        step = (
            frontier.join(graph, frontier["v"] == graph["src"])
            .groupBy("s", F.col("dst").alias("v"))
            .agg(F.sum("sigma").alias("sigma"))
            .join(at_d, ["s", "v"])
        )
        levels.append(write_table(step, f"{work_dir}/level-{d}"))
    deps = None
    below = None  # (s, w, sigma_w, delta_w) of the level under the current one
    for d in range(len(levels) - 1, 0, -1):
        here = levels[d]
        if below is None:
            cur = here.select("s", "v", "sigma", F.lit(0.0).alias("delta"))
        else:
            coef = below.select(
                "s", F.col("v").alias("w"), ((1.0 + F.col("delta")) / F.col("sigma")).alias("c")
            )
            pulled = (
                coef.join(graph, coef["w"] == graph["dst"])
                .groupBy("s", F.col("src").alias("v"))
                .agg(F.sum("c").alias("c"))
            )
            cur = here.join(pulled, ["s", "v"], "left").select(
                "s", "v", "sigma", (F.col("sigma") * F.coalesce(F.col("c"), F.lit(0.0))).alias("delta")
            )
        cur = write_table(cur, f"{work_dir}/delta-{d}")
        part = cur.groupBy("v").agg(F.sum("delta").alias("dep"))
        deps = part if deps is None else deps.unionByName(part)
        below = cur
    if deps is None:
        return spark.createDataFrame([], "v bigint, dep double")
    return deps


def betweenness(edges: DataFrame, batch_size: int = 4096, work_dir: str | None = None,
                sent_edges: int = SENT_EDGES) -> DataFrame:
    """``id, betweenness`` for every vertex of the distinct non-loop edges (0 when never inner).

    ``batch_size`` is the number of sources searched at once in graphs of over ``sent_edges`` edges.
    """
    spark = edges.sparkSession
    work_dir = work_dir or new_work_dir(spark, "betweenness")
    graph = write_table(simple_edges(edges), f"{work_dir}/edges")
    vertices = write_table(
        graph.select(F.col("src").alias("id")).unionByName(graph.select(F.col("dst").alias("id"))).distinct(),
        f"{work_dir}/vertices",
    )
    if graph.count() <= sent_edges:
        return _per_vertex(vertices, write_table(_searched_in_tasks(graph), f"{work_dir}/dependencies"))
    numbered = write_table(
        with_positions(graph.select(F.col("src").alias("id")).distinct(), ["id"], work_dir=f"{work_dir}/pos")
        .withColumn("batch", F.floor(F.col("position") / batch_size).cast("bigint")),
        f"{work_dir}/sources",
    )
    batches = numbered.agg(F.max("batch").alias("m")).collect()[0]["m"]
    totals = []
    for b in range(0, (batches if batches is not None else -1) + 1):
        done = read_if_exists(spark, f"{work_dir}/batch-{b}/result", "v bigint, dep double")
        if done is None:
            deps = _batch_dependencies(graph, numbered.where(F.col("batch") == b).select("id"),
                                       f"{work_dir}/batch-{b}")
            done = write_table(deps.groupBy("v").agg(F.sum("dep").alias("dep")),
                               f"{work_dir}/batch-{b}/result")
        totals.append(done)
    summed = None
    for t in totals:
        summed = t if summed is None else summed.unionByName(t)
    if summed is None:
        return vertices.select("id", F.lit(0.0).alias("betweenness"))
    return _per_vertex(vertices, summed)


def _per_vertex(vertices: DataFrame, parts: DataFrame) -> DataFrame:
    per_vertex = parts.groupBy("v").agg(F.sum("dep").alias("betweenness"))
    return vertices.join(per_vertex, vertices["id"] == per_vertex["v"], "left").select(
        "id", F.coalesce(F.col("betweenness"), F.lit(0.0)).alias("betweenness")
    )
