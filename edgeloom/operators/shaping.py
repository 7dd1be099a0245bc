"""Projections, filters and reshaping of edge tables ``(src, dst)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def edges_of(follows: DataFrame) -> DataFrame:
    """The usable edges of a follows table: rows with a non-null ``dst``, repeats kept."""
    return follows.where(F.col("dst").isNotNull()).select("src", "dst")


def simple_edges(edges: DataFrame) -> DataFrame:
    """Distinct edges without self-loops: the graph path algorithms work on."""
    return edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def ids_below(edges: DataFrame, bound: int | None) -> DataFrame:
    """The subgraph induced by ids ``< bound`` (both ends). ``None`` keeps everything.

    Written as a plain filter so it reaches the Parquet scan as pushed predicates.
    """
    if bound is None:
        return edges
    return edges.where((F.col("src") < bound) & (F.col("dst") < bound))


def ids_at_most(edges: DataFrame, bound: int | None) -> DataFrame:
    """The subgraph induced by ids ``<= bound`` (both ends). ``None`` keeps everything."""
    if bound is None:
        return edges
    return edges.where((F.col("src") <= bound) & (F.col("dst") <= bound))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Every edge turned around; repeats and self-loops stay."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def adjacency_list(edges: DataFrame) -> DataFrame:
    """``id, neighbors``: each source with the sorted destinations of its edges, repeats kept.

    ``collect_list`` aggregates partially on the map side, so a source with many edges is
    combined per partition before the shuffle.
    """
    return edges.groupBy(F.col("src").alias("id")).agg(
        F.sort_array(F.collect_list("dst")).alias("neighbors")
    )


def adjacency_to_edges(adjacency: DataFrame, weight: int = 1) -> DataFrame:
    """Flatten ``id, neighbors`` back into one-hop ``src, dst, distance`` rows."""
    return adjacency.select(
        F.col("id").alias("src"),
        F.explode("neighbors").alias("dst"),
        F.lit(weight).cast("bigint").alias("distance"),
    )


def prune_sink_edges(edges: DataFrame) -> DataFrame:
    """Distinct edges whose destination has an out-edge, in one pass (not repeated)."""
    sources = edges.select(F.col("src").alias("_s")).distinct()
    return (
        edges.select("src", "dst").distinct()
        .join(sources, F.col("dst") == F.col("_s"), "left_semi")
    )


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """``a, b`` with ``a < b`` for every pair that follow each other.

    The self-join is keyed on the pair itself, so hot accounts do not skew it.
    """
    e = simple_edges(edges)
    back = e.select(F.col("src").alias("_bs"), F.col("dst").alias("_bd"))
    return (
        e.where(F.col("src") < F.col("dst"))
        .join(back, (F.col("src") == F.col("_bd")) & (F.col("dst") == F.col("_bs")), "left_semi")
        .select(F.col("src").alias("a"), F.col("dst").alias("b"))
    )


def reciprocity(edges: DataFrame) -> DataFrame:
    """``num_edges, num_reciprocated, reciprocity`` over distinct non-loop edges."""
    e = simple_edges(edges)
    back = e.select(F.col("src").alias("_bs"), F.col("dst").alias("_bd"), F.lit(True).alias("_r"))
    flagged = e.join(
        back, (F.col("src") == F.col("_bd")) & (F.col("dst") == F.col("_bs")), "left"
    )
    return flagged.agg(
        F.count(F.lit(1)).alias("num_edges"),
        F.count(F.col("_r")).alias("num_reciprocated"),
    ).select(
        "num_edges",
        "num_reciprocated",
        F.when(F.col("num_edges") > 0, F.col("num_reciprocated") / F.col("num_edges"))
        .alias("reciprocity"),
    )
