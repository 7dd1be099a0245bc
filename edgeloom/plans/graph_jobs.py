"""Jobs over the follower graph snapshot: statistics, shapes and estimates.

Each job takes the Spark session and the folder holding the tables and returns its main
result as a DataFrame; jobs with side outputs also write them below ``out_dir`` (a fresh
folder under the checkpoint root by default). Edges are the ``follows`` rows with a ``dst``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators import degrees as deg
from edgeloom.operators import shaping, sketches
from edgeloom.operators.ordering import exact_quantiles
from edgeloom.sinks.text import write_degree_csv, write_scalar
from edgeloom.sources.tables import follows
from edgeloom.storage import new_work_dir, write_table

# Reference SQL (DuckDB dialect) for the degree table of the statistics job.
DEGREE_TABLE_SQL = """
WITH e AS (SELECT src, dst FROM follows WHERE dst IS NOT NULL),
ends AS (SELECT dst AS id, 1 AS i, 0 AS o FROM e UNION ALL SELECT src, 0, 1 FROM e)
SELECT id, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree
FROM ends GROUP BY id
"""

GRAPH_TOTALS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) FILTER (WHERE dst IS NULL) AS BIGINT) AS num_null_dst,
       CAST(count(dst) AS BIGINT) AS num_edges,
       CAST((SELECT count(*) FROM (SELECT DISTINCT src, dst FROM follows WHERE dst IS NOT NULL)) AS BIGINT)
         AS num_distinct_edges,
       CAST(count(*) FILTER (WHERE src = dst) AS BIGINT) AS num_self_loops,
       CAST(count(DISTINCT src) FILTER (WHERE dst IS NOT NULL) AS BIGINT) AS num_sources,
       CAST(count(DISTINCT dst) AS BIGINT) AS num_targets,
       CAST((SELECT count(*) FROM (SELECT src AS id FROM follows WHERE dst IS NOT NULL
              UNION SELECT dst FROM follows WHERE dst IS NOT NULL)) AS BIGINT) AS num_accounts
FROM follows
"""

DEGREE_DISTRIBUTION_SQL = f"""
WITH d AS ({DEGREE_TABLE_SQL})
SELECT 'in_degree' AS metric, in_degree AS degree, CAST(count(*) AS BIGINT) AS num_accounts
FROM d GROUP BY in_degree
UNION ALL
SELECT 'out_degree', out_degree, CAST(count(*) AS BIGINT) FROM d GROUP BY out_degree
"""

TOP_FOLLOWED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, id) AS BIGINT) AS rank, id, in_degree
FROM (SELECT dst AS id, CAST(count(*) AS BIGINT) AS in_degree FROM follows
      WHERE dst IS NOT NULL GROUP BY dst)
ORDER BY in_degree DESC, id LIMIT 100
"""

TOP_FOLLOWING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY out_degree DESC, id) AS BIGINT) AS rank, id, out_degree
FROM (SELECT src AS id, CAST(count(*) AS BIGINT) AS out_degree FROM follows
      WHERE dst IS NOT NULL GROUP BY src)
ORDER BY out_degree DESC, id LIMIT 100
"""

REVERSE_EDGES_SQL = "SELECT dst AS src, src AS dst FROM follows WHERE dst IS NOT NULL"

ADJACENCY_LIST_SQL = """
SELECT src AS id, list_sort(list(dst)) AS neighbors FROM follows WHERE dst IS NOT NULL GROUP BY src
"""

PRUNE_SINK_EDGES_SQL = """
SELECT DISTINCT src, dst FROM follows
WHERE dst IS NOT NULL AND dst IN (SELECT src FROM follows WHERE dst IS NOT NULL)
"""

MUTUAL_PAIRS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM follows WHERE dst IS NOT NULL AND src <> dst)
SELECT a.src AS a, a.dst AS b FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""

RECIPROCITY_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM follows WHERE dst IS NOT NULL AND src <> dst),
r AS (SELECT count(*) AS n FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src)
SELECT CAST((SELECT count(*) FROM e) AS BIGINT) AS num_edges, CAST(r.n AS BIGINT) AS num_reciprocated,
       CASE WHEN (SELECT count(*) FROM e) > 0 THEN r.n / (SELECT count(*) FROM e) END AS reciprocity
FROM r
"""


def graph_edges(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot's usable edges."""
    return shaping.edges_of(follows(spark, root))


def graph_stats_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The statistics job: per-account degrees, plus totals and degree files on disk.

    Writes ``numTotalEdges``, ``numNodesWithInEdges``, ``numNodesWithOutEdges`` (one number
    each), ``countsNodeInEdges`` and ``countsNodeOutEdges`` (``id,count`` without header), and
    ``nodeStatsDf`` (the full table with header), all sorted by id. One degree table feeds
    everything, so the follows table is scanned once for the degrees.
    """
    out_dir = out_dir or new_work_dir(spark, "graph-stats")
    edges = graph_edges(spark, root)
    table = deg.degree_table(edges).cache()
    try:
        write_scalar(deg.edge_count(edges), f"{out_dir}/numTotalEdges")
        write_scalar(table.agg(F.count(F.when(F.col("in_degree") > 0, 1))), f"{out_dir}/numNodesWithInEdges")
        write_scalar(table.agg(F.count(F.when(F.col("out_degree") > 0, 1))), f"{out_dir}/numNodesWithOutEdges")
        write_degree_csv(table.where(F.col("in_degree") > 0).select("id", "in_degree"),
                         f"{out_dir}/countsNodeInEdges", header=False)
        write_degree_csv(table.where(F.col("out_degree") > 0).select("id", "out_degree"),
                         f"{out_dir}/countsNodeOutEdges", header=False)
        write_degree_csv(table, f"{out_dir}/nodeStatsDf", header=True)
        return write_table(table, f"{out_dir}/degrees")
    finally:
        table.unpersist()


def graph_totals(spark: SparkSession, root: str) -> DataFrame:
    """One-row size and quality profile of the snapshot."""
    return deg.graph_totals(follows(spark, root))


def degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many accounts hold each follower count and each following count."""
    return deg.degree_distribution(deg.degree_table(graph_edges(spark, root)))


def top_followed_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The 100 accounts with the most followers."""
    return deg.top_accounts(deg.in_degrees(graph_edges(spark, root)), "in_degree", 100)


def top_following_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The 100 accounts that follow the most others."""
    return deg.top_accounts(deg.out_degrees(graph_edges(spark, root)), "out_degree", 100)


def reverse_edges(spark: SparkSession, root: str) -> DataFrame:
    """The graph with every edge turned around."""
    return shaping.reverse_edges(graph_edges(spark, root))


def adjacency_list(spark: SparkSession, root: str) -> DataFrame:
    """Each account's sorted list of the accounts it follows, repeats kept."""
    return shaping.adjacency_list(graph_edges(spark, root))


def prune_sink_edges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct follows of accounts that follow someone, in one pass."""
    return shaping.prune_sink_edges(graph_edges(spark, root))


def mutual_follow_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of accounts that follow each other, smaller id first."""
    return shaping.mutual_pairs(graph_edges(spark, root))


def reciprocity_summary(spark: SparkSession, root: str) -> DataFrame:
    """The share of follows answered by a follow back."""
    return shaping.reciprocity(graph_edges(spark, root))


def approx_account_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimates of sources, targets and accounts."""
    return sketches.approx_account_counts(graph_edges(spark, root))


def approx_degree_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate degree quantiles 0.5, 0.9, 0.99, 0.999 per degree column."""
    return sketches.approx_degree_quantiles(graph_edges(spark, root))


def approx_top_followed(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with at least 1% of all follows, with estimated follower counts."""
    return sketches.approx_top_followed(graph_edges(spark, root))


def exact_degree_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact degree quantiles (linear interpolation) for checking the approximate ones."""
    long = deg.unpivot_degrees(deg.degree_table(graph_edges(spark, root)))
    return exact_quantiles(long, "metric", "value", [0.5, 0.9, 0.99, 0.999]).select(
        "metric", "q", F.col("quantile").alias("value")
    )


def adjacency_to_edges(spark: SparkSession, root: str) -> DataFrame:
    """The stored lists of followed accounts as single follows with a starting distance of 1."""
    return shaping.adjacency_to_edges(adjacency_list(spark, root))


ADJACENCY_TO_EDGES_SQL = """
SELECT src, dst, CAST(1 AS BIGINT) AS distance FROM follows WHERE dst IS NOT NULL
"""
