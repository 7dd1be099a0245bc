"""The cycle job and its parts: walk sets, closed-walk counts and the two-line report.

The graph is the snapshot's edges with both ids below a bound (30000 by default, the bound
the job has always used); the bound is a pushed-down filter on the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeloom.operators import cycles
from edgeloom.operators.shaping import edges_of, ids_below
from edgeloom.sources.tables import follows
from edgeloom.storage import new_work_dir

CYCLE_BOUND = 30_000
MAX_LENGTH = 4
BENCH_BOUNDS = (10_000, 20_000, 30_000, 50_000)

# Reference SQL (DuckDB) for closed-walk counts below the bound; a recursive walk
# enumeration that only suits small graphs, as a check.
CLOSED_WALK_COUNTS_SQL = """
WITH RECURSIVE e AS (SELECT src, dst FROM follows WHERE dst IS NOT NULL AND src < 30000 AND dst < 30000),
w1 AS (SELECT DISTINCT src, dst FROM e WHERE dst IN (SELECT src FROM e)),
w(src, dst, k) AS (
  SELECT src, dst, 1 FROM w1
  UNION
  SELECT w.src, w1.dst, w.k + 1 FROM w JOIN w1 ON w.dst = w1.src
  WHERE w.k < 4 AND (w.k = 1 OR w.src <> w.dst)),
c AS (SELECT k, count(*) FILTER (WHERE src = dst) AS n FROM w WHERE k > 1 GROUP BY k)
SELECT CAST(l.k AS BIGINT) AS length, CAST(coalesce(c.n, 0) AS BIGINT) AS num_vertices
FROM (SELECT unnest(range(2, 5)) AS k) l LEFT JOIN c ON l.k = c.k
"""


def _walks_sql(bound_filter: str, bound_select: str) -> str:
    """Recursive walk enumeration per bound (DuckDB); only suitable for small graphs."""
    return f"""
WITH RECURSIVE e AS (SELECT {bound_select} src, dst FROM follows, {bound_filter}),
w1 AS (SELECT DISTINCT e.* FROM e WHERE EXISTS (SELECT 1 FROM e e2 WHERE e2.src = e.dst AND e2.b = e.b)),
w(b, src, dst, k) AS (
  SELECT b, src, dst, 1 FROM w1
  UNION
  SELECT w.b, w.src, w1.dst, w.k + 1 FROM w JOIN w1 ON w.dst = w1.src AND w.b = w1.b
  WHERE w.k < 4 AND (w.k = 1 OR w.src <> w.dst))
"""


_ONE_BOUND = _walks_sql("(SELECT 30000 AS b) bs WHERE dst IS NOT NULL AND src < bs.b AND dst < bs.b", "bs.b AS b,")

VERTICES_ON_CYCLES_SQL = _ONE_BOUND + """
SELECT CAST(k AS BIGINT) AS length, src AS id FROM w WHERE k > 1 AND src = dst
"""

WALK_ENDPOINTS_SQL = _ONE_BOUND + """
SELECT DISTINCT src, dst FROM w WHERE k = 3
"""

CYCLE_REPORT_SQL = _ONE_BOUND + """
, c AS (SELECT k, count(*) AS n FROM w WHERE k > 1 AND src = dst GROUP BY k),
m AS (SELECT max(k) AS mk FROM c)
SELECT CAST(4 AS BIGINT) AS cycle_length,
       CAST(coalesce((SELECT n FROM c WHERE k = (SELECT mk FROM m)) // 4, 0) AS BIGINT) AS total_cycles,
       CAST(coalesce((SELECT mk FROM m), 0) AS BIGINT) AS max_cycle_size
"""

CYCLE_COUNTS_BY_BOUND_SQL = _walks_sql(
    "(SELECT unnest([10000, 20000, 30000, 50000]) AS b) bs WHERE dst IS NOT NULL AND src < bs.b AND dst < bs.b",
    "bs.b AS b,",
) + """
, c AS (SELECT b, k, count(*) AS n FROM w WHERE k > 1 AND src = dst GROUP BY b, k),
g AS (SELECT b, k FROM (SELECT unnest([10000, 20000, 30000, 50000]) AS b), (SELECT unnest([2, 3, 4]) AS k)),
f AS (SELECT g.b, g.k, coalesce(c.n, 0) AS n FROM g LEFT JOIN c USING (b, k)),
m AS (SELECT b, max(k) FILTER (WHERE n > 0) AS mk FROM f GROUP BY b)
SELECT CAST(f.b AS BIGINT) AS bound, CAST(f.k AS BIGINT) AS length, CAST(f.n AS BIGINT) AS num_vertices,
       CAST(coalesce(m.mk, 0) AS BIGINT) AS max_cycle_size,
       CAST(coalesce((SELECT f2.n FROM f f2 WHERE f2.b = f.b AND f2.k = m.mk) // 4, 0) AS BIGINT) AS total_cycles
FROM f JOIN m USING (b)
"""


def bounded_edges(spark: SparkSession, root: str, bound: int) -> DataFrame:
    """Snapshot edges with both ids below ``bound``."""
    return ids_below(edges_of(follows(spark, root)), bound)


def walk_endpoints(spark: SparkSession, root: str, length: int = 3) -> DataFrame:
    """Start and end accounts of the walk set of ``length`` below the bound."""
    return cycles.walk_endpoints(bounded_edges(spark, root, CYCLE_BOUND), length)


def closed_walk_counts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts below the bound with a closed walk of each length 2 to 4."""
    return cycles.closed_walk_counts(bounded_edges(spark, root, CYCLE_BOUND), MAX_LENGTH)


def vertices_on_short_cycles(spark: SparkSession, root: str) -> DataFrame:
    """``length, id`` of the accounts closing a walk of length 2, 3 or 4."""
    walks = cycles.ClosedWalks(bounded_edges(spark, root, CYCLE_BOUND))
    return walks.vertices(MAX_LENGTH)


def cycle_report_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The cycle job: its report row, also written as two text lines.

    ``Total Cycles with length K is: N`` and ``Max Cycle Size is: M``.
    """
    out_dir = out_dir or new_work_dir(spark, "cycle-report")
    report = cycles.cycle_report(bounded_edges(spark, root, CYCLE_BOUND), MAX_LENGTH)
    report = spark.createDataFrame(report.collect(), report.schema)
    lines = report.select(
        F.explode(
            F.array(
                F.format_string("Total Cycles with length %d is: %d", "cycle_length", "total_cycles"),
                F.format_string("Max Cycle Size is: %d", "max_cycle_size"),
            )
        ).alias("value")
    )
    lines.coalesce(1).write.mode("overwrite").text(f"{out_dir}/report")
    return report


def edges_by_bound(spark: SparkSession, root: str, bounds) -> DataFrame:
    """``bound, src, dst``: each snapshot edge once for every bound both its ids are below.

    One scan, with the largest bound pushed to Parquet as a filter.
    """
    top = max(bounds)
    e = bounded_edges(spark, root, top)
    fits = F.filter(
        F.array(*[F.lit(b).cast("bigint") for b in sorted(bounds)]),
        lambda b: (F.col("src") < b) & (F.col("dst") < b),
    )
    return e.select(F.explode(fits).alias("bound"), "src", "dst")


def cycle_counts_by_bound(spark: SparkSession, root: str, bounds=BENCH_BOUNDS) -> DataFrame:
    """Closed-walk counts and the report figures for each id bound of the benchmark.

    All bounds run as one set of jobs: ``bound`` is an extra key of every join and
    aggregation, so the walk sets of the four graphs are built side by side.
    """
    walks = cycles.ClosedWalks(edges_by_bound(spark, root, bounds), keys=["bound"])
    listed = spark.createDataFrame([(int(b),) for b in bounds], "bound bigint")
    allc = walks.counts(MAX_LENGTH, key_values=listed)
    # Three rows per bound: the per-bound window is tiny.
    per_bound = Window.partitionBy("bound")
    top = F.max(F.when(F.col("num_vertices") > 0, F.col("length"))).over(per_bound)
    top_n = F.max(F.when(F.col("num_vertices") > 0, F.struct("length", "num_vertices"))).over(per_bound)
    return allc.select(
        "bound", "length", "num_vertices",
        F.coalesce(top, F.lit(0)).cast("bigint").alias("max_cycle_size"),
        F.coalesce(F.floor(top_n.getField("num_vertices") / F.lit(MAX_LENGTH)), F.lit(0))
        .cast("bigint").alias("total_cycles"),
    )
