"""Degree tables and their statistics.

Repeated edges count every time and a self-loop adds one to both degrees of its account,
because nothing here de-duplicates. All aggregations are partial (map-side) first, so a hot
account such as one followed by a third of all edges costs one combined row per partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.operators.ordering import exact_quantiles

DEGREE_COLUMNS = ("in_degree", "out_degree")


def in_degrees(edges: DataFrame) -> DataFrame:
    """``id, in_degree``: edges per destination; accounts without followers have no row."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``id, out_degree``: edges per source; accounts that follow no one have no row."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def degree_table(edges: DataFrame) -> DataFrame:
    """``id, in_degree, out_degree`` for every account on an edge; a missing side is 0.

    Each edge is expanded into its two endpoint contributions and summed once per id: one
    shuffle, instead of two aggregations and a full outer join.
    """
    ends = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        )
    )
    return ends.groupBy("id").agg(
        F.sum("i").cast("bigint").alias("in_degree"),
        F.sum("o").cast("bigint").alias("out_degree"),
    )


def total_degrees(degrees: DataFrame) -> DataFrame:
    """Adds ``total_degree = in_degree + out_degree``."""
    return degrees.withColumn("total_degree", F.col("in_degree") + F.col("out_degree"))


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Merge one-row aggregates with disjoint columns into a single row (no join)."""
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = merged.columns
    return merged.agg(*[F.max(c).alias(c) for c in cols])


def graph_totals(follows: DataFrame) -> DataFrame:
    """One-row size and quality profile of a raw follows table (null ``dst`` allowed)."""
    pairs = follows.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    has_dst = F.col("dst").isNotNull()
    sizes = pairs.agg(
        F.sum("n").alias("num_rows"),
        F.sum(F.when(~has_dst, F.col("n")).otherwise(0)).alias("num_null_dst"),
        F.sum(F.when(has_dst, F.col("n")).otherwise(0)).alias("num_edges"),
        F.count(F.when(has_dst, 1)).alias("num_distinct_edges"),
        F.sum(F.when(F.col("src") == F.col("dst"), F.col("n")).otherwise(0)).alias("num_self_loops"),
    )
    deg = degree_table(follows.where(has_dst)).agg(
        F.count(F.when(F.col("out_degree") > 0, 1)).alias("num_sources"),
        F.count(F.when(F.col("in_degree") > 0, 1)).alias("num_targets"),
        F.count(F.lit(1)).alias("num_accounts"),
    )
    row = combine_rows(sizes, deg)
    names = ["num_rows", "num_null_dst", "num_edges", "num_distinct_edges", "num_self_loops",
             "num_sources", "num_targets", "num_accounts"]
    return row.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in names])


def edge_count(edges: DataFrame) -> DataFrame:
    """``num_edges``: all edges, repeats counting."""
    return edges.agg(F.count(F.lit(1)).cast("bigint").alias("num_edges"))


def target_count(edges: DataFrame) -> DataFrame:
    """``num_targets``: accounts with at least one follower."""
    return edges.agg(F.count_distinct("dst").cast("bigint").alias("num_targets"))


def source_count(edges: DataFrame) -> DataFrame:
    """``num_sources``: accounts that follow at least one other."""
    return edges.agg(F.count_distinct("src").cast("bigint").alias("num_sources"))


def unpivot_degrees(degrees: DataFrame, columns=DEGREE_COLUMNS) -> DataFrame:
    """``id, metric, value`` with one row per account and degree column."""
    return degrees.unpivot("id", list(columns), "metric", "value")


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """``metric, degree, num_accounts``: how many accounts hold each degree value."""
    return (
        unpivot_degrees(degrees)
        .groupBy("metric", F.col("value").cast("bigint").alias("degree"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("num_accounts"))
    )


def top_accounts(degrees: DataFrame, column: str, k: int = 100) -> DataFrame:
    """``rank, id, <column>``: the ``k`` largest values, ties to the smaller id.

    ``orderBy(...).limit(k)`` plans as a top-k per partition plus a merge of k rows each; the
    ranking window then runs over those k rows only.
    """
    top = (
        degrees.where(F.col(column) > 0)
        .select("id", column)
        .orderBy(F.desc(column), F.asc("id"))
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.desc(column), F.asc("id")))
    return top.select(rank.cast("bigint").alias("rank"), "id", F.col(column).cast("bigint"))


def degree_totals(degrees: DataFrame) -> DataFrame:
    """``num_accounts, max_id, sum_in, sum_out`` of a degree table."""
    return degrees.agg(
        F.count(F.lit(1)).cast("bigint").alias("num_accounts"),
        F.max("id").cast("bigint").alias("max_id"),
        F.sum("in_degree").cast("bigint").alias("sum_in"),
        F.sum("out_degree").cast("bigint").alias("sum_out"),
    )


def degree_summary(degrees: DataFrame, columns=("id",) + DEGREE_COLUMNS,
                   work_dir: str | None = None) -> DataFrame:
    """Per column: count, mean, sample std (null below two rows), min, quartiles, max.

    Quartiles are exact with linear interpolation at ``(n - 1) q``, computed from global
    positions rather than a per-group buffer, so a column of a billion distinct ids needs no
    single task to hold it.
    """
    long = degrees.unpivot([], list(columns), "metric", "value").withColumn(
        "value", F.col("value").cast("double")
    )
    moments = long.groupBy("metric").agg(
        F.count("value").cast("bigint").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = exact_quantiles(long, "metric", "value", [0.25, 0.5, 0.75], work_dir=work_dir)
    wide = quartiles.groupBy("metric").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("quantile"))
    wide = wide.toDF("metric", "p25", "p50", "p75")
    return moments.join(wide, "metric", "left").select(
        "metric", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "p25", "p50", "p75", "max",
    )


def degree_histogram(degrees: DataFrame, columns, bins: int = 10, name: str | None = None) -> DataFrame:
    """Equal-width bins over one range shared by ``columns``; the last bin is closed.

    Output ``histogram, metric, bin, bin_lo, bin_hi, n`` with every bin present. The range is a
    one-row aggregate attached to each value by a broadcast join of that single row; the bin
    grid is ``columns x bins`` rows, fixed by the arguments.
    """
    spark = degrees.sparkSession
    long = degrees.unpivot([], list(columns), "metric", "value").withColumn(
        "value", F.col("value").cast("double")
    ).where(F.col("value").isNotNull())
    rng = long.agg(
        F.lit(1).alias("_k"), F.min("value").alias("lo"), F.max("value").alias("hi")
    ).where(F.col("lo").isNotNull())
    span = F.col("hi") - F.col("lo")
    b = F.when(span == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) * bins / span), F.lit(bins - 1))
    )
    counts = (
        long.withColumn("_k", F.lit(1)).join(F.broadcast(rng), "_k")
        .groupBy("metric", b.cast("bigint").alias("bin"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )
    grid = spark.createDataFrame(
        [(1, m, i) for m in columns for i in range(bins)], "_k int, metric string, bin bigint"
    )
    width = span / bins
    return (
        grid.join(F.broadcast(rng), "_k")
        .join(counts, ["metric", "bin"], "left")
        .select(
            F.lit(name).cast("string").alias("histogram"),
            "metric",
            "bin",
            (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
            (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_hi"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        )
    )


def degree_series(degrees: DataFrame, bucket_width: int = 1) -> DataFrame:
    """Degrees summed into id buckets of ``bucket_width``: the data behind degree-by-id plots."""
    bucket = F.col("id") - F.pmod(F.col("id"), F.lit(bucket_width).cast("bigint"))
    return (
        degrees.groupBy(bucket.alias("id_bucket"))
        .agg(
            F.sum("in_degree").cast("bigint").alias("in_degree"),
            F.sum("out_degree").cast("bigint").alias("out_degree"),
            F.sum(F.col("in_degree") + F.col("out_degree")).cast("bigint").alias("total_degree"),
            F.count(F.lit(1)).cast("bigint").alias("num_accounts"),
        )
    )


def degree_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per id in either table: old and new degrees and their change."""
    o = old.select("id", F.col("in_degree").alias("old_in"), F.col("out_degree").alias("old_out"))
    n = new.select("id", F.col("in_degree").alias("new_in"), F.col("out_degree").alias("new_out"))
    j = o.join(n, "id", "full")
    new_in = F.coalesce("new_in", F.lit(0)).cast("bigint")
    new_out = F.coalesce("new_out", F.lit(0)).cast("bigint")
    return j.select(
        "id", F.col("old_in").cast("bigint"), F.col("old_out").cast("bigint"),
        new_in.alias("new_in"), new_out.alias("new_out"),
        (new_in - F.coalesce("old_in", F.lit(0))).cast("bigint").alias("in_change"),
        (new_out - F.coalesce("old_out", F.lit(0))).cast("bigint").alias("out_change"),
    )
