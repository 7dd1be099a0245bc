"""The path job, the diameter job, and other fewest-hop questions about the graph.

Bounded jobs use the accounts below id 10000, the bound the path job has always used.
Distances ignore repeated rows and self-loops. Every search writes its rounds below a work
folder, so a stopped job resumes when it is given the same folder again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators import components, paths
from edgeloom.operators.centrality import betweenness
from edgeloom.operators.components import connected_components
from edgeloom.operators.events import apply_events, clean_events, snapshot_pairs
from edgeloom.operators.reach import hop_search
from edgeloom.operators.shaping import edges_of, ids_below, simple_edges
from edgeloom.operators.sketches import approx_hop_plot as hop_plot_estimate
from edgeloom.sinks.text import write_distances, write_scalar
from edgeloom.sources.tables import follow_events, follows
from edgeloom.storage import new_work_dir, small_tasks, write_table

PATH_BOUND = 10_000
HOUSE_ACCOUNT = 3

WITHIN_TWO_HOPS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM follows WHERE dst IS NOT NULL AND src <> dst),
two AS (SELECT DISTINCT a.src, b.dst FROM e a JOIN e b ON a.dst = b.src WHERE a.src <> b.dst)
SELECT src, dst, CAST(1 AS BIGINT) AS distance FROM e
UNION ALL
SELECT src, dst, CAST(2 AS BIGINT) FROM two
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.src = two.src AND e.dst = two.dst)
"""

TWO_HOP_REACH_SQL = f"""
WITH p AS ({WITHIN_TWO_HOPS_SQL})
SELECT src AS id, CAST(count(*) FILTER (WHERE distance = 1) AS BIGINT) AS one_hop,
       CAST(count(*) FILTER (WHERE distance = 2) AS BIGINT) AS two_hop,
       CAST(count(*) AS BIGINT) AS within_two
FROM p GROUP BY src
"""


def path_edges(spark: SparkSession, root: str, bound: int | None = PATH_BOUND) -> DataFrame:
    """Distinct non-loop snapshot edges with both ids below ``bound`` (``None``: no bound)."""
    return simple_edges(ids_below(edges_of(follows(spark, root)), bound))


def shortest_paths_job(spark: SparkSession, root: str, out_dir: str | None = None,
                       weight: int = 1) -> DataFrame:
    """The path job: distances of all reachable pairs below the bound.

    Writes ``convergedDistances`` as ``((dst,src),distance)`` lines and ``diameter`` as the
    round count (the largest distance in hops, or 1). ``out_dir/search`` holds the rounds;
    running again with the same ``out_dir`` resumes from the last finished round.
    """
    out_dir = out_dir or new_work_dir(spark, "shortest-paths")
    search = hop_search(path_edges(spark, root), f"{out_dir}/search")
    distances = paths.pairs_of(search, weight)
    write_distances(distances, f"{out_dir}/convergedDistances")
    write_scalar(spark.range(1).select(F.lit(paths.round_count(search)).alias("rounds")),
                 f"{out_dir}/diameter")
    return distances


def path_convergence(spark: SparkSession, root: str) -> DataFrame:
    """New pairs found in each round below the bound, ending with the round that finds none."""
    return paths.path_convergence(hop_search(path_edges(spark, root)))


def diameter_below_bound(spark: SparkSession, root: str) -> DataFrame:
    """The diameter below the bound and the smallest pair attaining it."""
    return paths.diameter(path_edges(spark, root))


def path_length_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pair count, mean, median, effective diameter and diameter below the bound."""
    return paths.path_length_summary(hop_search(path_edges(spark, root)))


def reachability_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per account below the bound: reach, eccentricity, total and mean distance."""
    return paths.reachability_profile(path_edges(spark, root))


def distances_within_two_hops(spark: SparkSession, root: str) -> DataFrame:
    """Every follow and follow-of-follow pair of the whole graph with its distance."""
    return paths.within_two_hops(path_edges(spark, root, None))


def two_hop_reach_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per account: accounts at one hop, at exactly two, and both."""
    return paths.two_hop_reach_counts(path_edges(spark, root, None))


def single_source_hops(spark: SparkSession, root: str, source: int = HOUSE_ACCOUNT) -> DataFrame:
    """Distance from the house account to everything it reaches in the whole graph."""
    return paths.single_source_hops(path_edges(spark, root, None), source)


def diameter_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The diameter job over the whole graph; also writes ``((dst,src),distance)``."""
    out_dir = out_dir or new_work_dir(spark, "diameter")
    result = paths.diameter(path_edges(spark, root, None), work_dir=f"{out_dir}/search")
    result = spark.createDataFrame(result.collect(), result.schema)
    write_distances(result, f"{out_dir}/diameter", single_file=True)
    return result


def strong_components(spark: SparkSession, root: str) -> DataFrame:
    """Strongly connected groups below the bound, labelled by their smallest id."""
    return components.strong_components(path_edges(spark, root))


def follow_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of the whole graph connected by follows in either direction."""
    return connected_components(edges_of(follows(spark, root)))


def approx_hop_plot(spark: SparkSession, root: str) -> DataFrame:
    """Estimated ordered pairs within 1 to 8 hops over the whole graph."""
    return hop_plot_estimate(path_edges(spark, root, None), max_hops=8)


def paths_after_events(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Distances below the bound on the graph after all follow events; replaces the table.

    The merged graph is the same one the event merge job produces; the distance table is
    written to ``out_dir/distances`` (a new folder each run) and read back.
    """
    out_dir = out_dir or new_work_dir(spark, "paths-after-events")
    current = apply_events(snapshot_pairs(follows(spark, root)), clean_events(follow_events(spark, root)))
    e = simple_edges(ids_below(current, PATH_BOUND))
    distances = paths.shortest_paths(e, work_dir=f"{out_dir}/search")
    distances.write.mode("overwrite").parquet(f"{out_dir}/distances")
    return spark.read.parquet(f"{out_dir}/distances")



def betweenness_centrality(spark: SparkSession, root: str) -> DataFrame:
    """How often each account below the bound lies inside shortest paths between others."""
    return betweenness(path_edges(spark, root))


def weak_component_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Size of each weakly connected group of the whole graph and its share of accounts."""
    comps = connected_components(edges_of(follows(spark, root)))
    with small_tasks(comps):
        sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("num_accounts"))
        sizes = write_table(sizes, f"{new_work_dir(spark, 'component-sizes')}/sizes")
    total = sizes.agg(F.sum("num_accounts").alias("_n"), F.lit(1).alias("_k"))
    return sizes.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").select(
        "component", "num_accounts", (F.col("num_accounts") / F.col("_n")).alias("share")
    )


def hop_plot_below_bound(spark: SparkSession, root: str, max_hops: int = 8) -> DataFrame:
    """Exact ordered pairs within 1..max_hops hops below the bound, from the packed search."""
    search = hop_search(path_edges(spark, root), max_hops=max_hops)
    counts = search.pairs_by_distance
    rows = [(d, float(sum(n for k, n in counts.items() if k <= d))) for d in range(1, max_hops + 1)]
    return spark.createDataFrame(rows, "hops bigint, pairs_within double")


def extend_distances(spark: SparkSession, root: str) -> DataFrame:
    """The distances within two hops, lengthened by one more follow; the smallest per pair stays."""
    edges = simple_edges(edges_of(follows(spark, root)))
    return paths.extend_distances(distances_within_two_hops(spark, root), edges)
