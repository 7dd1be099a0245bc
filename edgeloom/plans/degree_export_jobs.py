"""Jobs over the older per-account degree CSV export (held as raw lines).

They rebuild the profiling notebook as Spark jobs: a clean degree table, its totals and
summary statistics, histogram and series data for charts, and comparisons with the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.operators import degrees as deg
from edgeloom.operators.shaping import edges_of
from edgeloom.sources import degree_csv
from edgeloom.sources.tables import degree_dump, follows
from edgeloom.storage import new_work_dir

SERIES_WIDTH = 1000
SUMMARY_COLUMNS = ("id", "in_degree", "out_degree")

# Reference SQL (DuckDB) for the valid lines of the export and the table kept from them.
VALID_DEGREE_LINES_SQL = """
WITH t AS (SELECT file_name, line_no, trim(line, ' \t\r') AS l FROM degree_dump),
f AS (SELECT file_name, line_no, string_split(l, ',') AS p FROM t
      WHERE l <> '' AND l <> 'id,in_edges_(num_followers),out_edges_(num_following)'),
g AS (SELECT file_name, line_no, len(p) AS n,
             trim(p[1], ' \t\r') AS a, trim(p[2], ' \t\r') AS b, trim(p[3], ' \t\r') AS c FROM f),
v AS (SELECT file_name, line_no, n,
             CASE WHEN regexp_full_match(a, '-?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(a, '^(-?[0-9]+)', 1) AS BIGINT) END AS id,
             CASE WHEN regexp_full_match(b, '-?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(b, '^(-?[0-9]+)', 1) AS BIGINT) END AS in_degree,
             CASE WHEN regexp_full_match(c, '-?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(c, '^(-?[0-9]+)', 1) AS BIGINT) END AS out_degree
      FROM g)
SELECT file_name, line_no, id, in_degree, out_degree FROM v
WHERE n = 3 AND id IS NOT NULL AND in_degree IS NOT NULL AND out_degree IS NOT NULL
"""

READ_DEGREE_TABLE_SQL = f"""
WITH ok AS ({VALID_DEGREE_LINES_SQL})
SELECT id, arg_max(in_degree, (file_name, line_no)) AS in_degree,
       arg_max(out_degree, (file_name, line_no)) AS out_degree
FROM ok GROUP BY id
"""

DEGREE_CONFLICTS_SQL = f"""
WITH ok AS ({VALID_DEGREE_LINES_SQL})
SELECT id, CAST(count(*) AS BIGINT) AS num_lines,
       CAST(count(DISTINCT (in_degree, out_degree)) AS BIGINT) AS num_distinct,
       min(in_degree) AS min_in, max(in_degree) AS max_in, min(out_degree) AS min_out, max(out_degree) AS max_out,
       arg_max(in_degree, (file_name, line_no)) AS kept_in, arg_max(out_degree, (file_name, line_no)) AS kept_out
FROM ok GROUP BY id HAVING count(*) >= 2
"""

DEGREE_TOTALS_SQL = f"""
WITH d AS ({READ_DEGREE_TABLE_SQL})
SELECT CAST(count(*) AS BIGINT) AS num_accounts, max(id) AS max_id,
       CAST(sum(in_degree) AS BIGINT) AS sum_in, CAST(sum(out_degree) AS BIGINT) AS sum_out FROM d
"""

DEGREE_SERIES_SQL = f"""
WITH d AS ({READ_DEGREE_TABLE_SQL})
SELECT CAST(floor(id / 1000) * 1000 AS BIGINT) AS id_bucket, CAST(sum(in_degree) AS BIGINT) AS in_degree,
       CAST(sum(out_degree) AS BIGINT) AS out_degree, CAST(sum(in_degree + out_degree) AS BIGINT) AS total_degree,
       CAST(count(*) AS BIGINT) AS num_accounts
FROM d GROUP BY 1
"""

DEGREE_PROFILE_SQL = f"""
WITH d AS ({READ_DEGREE_TABLE_SQL}),
l AS (SELECT 'id' AS metric, CAST(id AS DOUBLE) AS v FROM d
      UNION ALL SELECT 'in_degree', CAST(in_degree AS DOUBLE) FROM d
      UNION ALL SELECT 'out_degree', CAST(out_degree AS DOUBLE) FROM d)
SELECT metric, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l GROUP BY metric
"""

DEGREE_DRIFT_SQL = f"""
WITH o AS ({READ_DEGREE_TABLE_SQL}),
e AS (SELECT src, dst FROM follows WHERE dst IS NOT NULL),
n AS (SELECT id, CAST(sum(i) AS BIGINT) AS new_in, CAST(sum(o) AS BIGINT) AS new_out FROM
      (SELECT dst AS id, 1 AS i, 0 AS o FROM e UNION ALL SELECT src, 0, 1 FROM e) GROUP BY id)
SELECT coalesce(o.id, n.id) AS id, o.in_degree AS old_in, o.out_degree AS old_out,
       coalesce(n.new_in, 0) AS new_in, coalesce(n.new_out, 0) AS new_out,
       coalesce(n.new_in, 0) - coalesce(o.in_degree, 0) AS in_change,
       coalesce(n.new_out, 0) - coalesce(o.out_degree, 0) AS out_change
FROM o FULL OUTER JOIN n ON o.id = n.id
"""


def read_degree_table(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per account id of the export."""
    return degree_csv.degree_table_from_lines(degree_dump(spark, root))


def degree_dump_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ids with more than one valid line in the export, with their values."""
    return degree_csv.degree_line_conflicts(degree_dump(spark, root))


def degree_totals(spark: SparkSession, root: str) -> DataFrame:
    """Accounts, largest id and both degree sums of the export."""
    return deg.degree_totals(read_degree_table(spark, root))


def degree_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width bins per degree column: without and with the total degree."""
    table = deg.total_degrees(read_degree_table(spark, root))
    in_out = deg.degree_histogram(table, ["in_degree", "out_degree"], 10, "in_out")
    with_total = deg.degree_histogram(table, ["in_degree", "out_degree", "total_degree"], 10, "with_total")
    return in_out.unionByName(with_total)


def degree_series(spark: SparkSession, root: str, width: int = SERIES_WIDTH) -> DataFrame:
    """Degrees summed into id buckets of ``width`` accounts."""
    return deg.degree_series(read_degree_table(spark, root), width)


def degree_profile_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The profiling notebook as a job: summary rows, with totals and chart data written.

    Writes ``totals``, ``histogram`` and ``series`` (Parquet) below ``out_dir``.
    """
    out_dir = out_dir or new_work_dir(spark, "degree-profile")
    table = read_degree_table(spark, root)
    table.write.mode("overwrite").parquet(f"{out_dir}/degrees")
    table = spark.read.parquet(f"{out_dir}/degrees")
    deg.degree_totals(table).write.mode("overwrite").parquet(f"{out_dir}/totals")
    total = deg.total_degrees(table)
    deg.degree_histogram(total, ["in_degree", "out_degree"], 10, "in_out").unionByName(
        deg.degree_histogram(total, ["in_degree", "out_degree", "total_degree"], 10, "with_total")
    ).write.mode("overwrite").parquet(f"{out_dir}/histogram")
    deg.degree_series(table, SERIES_WIDTH).write.mode("overwrite").parquet(f"{out_dir}/series")
    return deg.degree_summary(table, SUMMARY_COLUMNS, work_dir=f"{out_dir}/quantiles")


def degree_drift(spark: SparkSession, root: str) -> DataFrame:
    """Old export degrees beside the current graph's degrees, per account."""
    old = read_degree_table(spark, root)
    new = deg.degree_table(edges_of(follows(spark, root)))
    return deg.degree_drift(old, new)
