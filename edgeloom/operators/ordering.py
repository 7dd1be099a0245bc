"""Global positions in a sorted order, computed without a single-partition window.

The rows are range-partitioned and sorted on the order keys, each partition's row (or weight)
total is summed into a table with one row per partition, and every row's position is its
partition's offset plus its running total inside the partition. The per-partition step is
written once to the shared folder so partition numbers stay fixed between the two passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.storage import new_work_dir, write_table


def with_positions(
    df: DataFrame,
    order_by: list[Column | str],
    weight: Column | None = None,
    work_dir: str | None = None,
    name: str = "position",
) -> DataFrame:
    """Adds ``name``: the 0-based position of each row's first unit in the global order.

    With ``weight`` a row stands for that many units (a value with its count), so the next
    row's position is this one's plus its weight. Ties in ``order_by`` are broken
    arbitrarily; pass a unique key last when that matters. ``order_by`` holds column names or
    unbound ``F.col`` expressions, since the rows are re-read from the written table.
    """
    spark = df.sparkSession
    order_by = [F.col(c) if isinstance(c, str) else c for c in order_by]
    work_dir = work_dir or new_work_dir(spark, "positions")
    w = (weight if weight is not None else F.lit(1)).cast("bigint")
    tagged = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_units", w)
    )
    if weight is None:  # the lower 33 bits number the rows of a partition
        tagged = tagged.withColumn("_row", F.monotonically_increasing_id().bitwiseAND(2**33 - 1))
    tagged = write_table(tagged, f"{work_dir}/tagged")
    per_part = tagged.groupBy("_part").agg(F.sum("_units").alias("_part_units"))
    # One row per partition: small and bounded by the partition count, so the running sum
    # over it and its broadcast are cheap.
    offsets = per_part.select(
        "_part",
        (F.sum("_part_units").over(Window.orderBy("_part")) - F.col("_part_units")).alias("_off"),
    )
    if weight is None:
        placed = tagged.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_off") + F.col("_row"))
        return placed.drop("_part", "_units", "_off", "_row")
    inside = Window.partitionBy("_part").orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_off") + F.sum("_units").over(inside) - F.col("_units"))
        .drop("_part", "_units", "_off")
    )


def _holds(k: Column) -> Column:
    """Whether the order statistic at position ``k`` falls on this (value, count) row."""
    return (F.col("_pos") <= k) & (k < F.col("_pos") + F.col("_cnt"))


def exact_quantiles(
    values: DataFrame, group: str, value: str, qs: list[float], work_dir: str | None = None
) -> DataFrame:
    """Exact quantiles per group with linear interpolation at position ``(n - 1) q``.

    ``values`` holds one row per observation. Equal values are first counted (partial
    aggregation), then positioned globally; the one or two order statistics that each
    quantile needs are picked by position. Output: ``group, q, quantile``.
    """
    spark = values.sparkSession
    work_dir = work_dir or new_work_dir(spark, "quantiles")
    counted = (
        values.where(F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    placed = with_positions(
        counted, [F.col(group), F.col(value)], weight=F.col("_cnt"), work_dir=work_dir
    )
    # Positions restart per group: subtract the group's first position.
    first = placed.groupBy(group).agg(
        F.min("position").alias("_g0"), F.sum("_cnt").alias("_n")
    )
    rel = placed.join(first, group).select(
        group, value, "_cnt", "_n", (F.col("position") - F.col("_g0")).alias("_pos")
    )
    rel = write_table(rel, f"{work_dir}/relative")
    picks = []
    for q in qs:
        exact = (F.col("_n") - 1) * F.lit(q)
        lo_k = F.floor(exact)
        hi_k = F.ceil(exact)
        lo = rel.where(_holds(lo_k)).select(group, F.col(value).cast("double").alias("_lo"))
        hi = rel.where(_holds(hi_k)).select(
            group, F.col(value).cast("double").alias("_hi"),
            (exact - F.floor(exact)).alias("_frac"),
        )
        picks.append(
            lo.join(hi, group).select(
                group,
                F.lit(q).alias("q"),
                (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac")).alias("quantile"),
            )
        )
    out = picks[0]
    for p in picks[1:]:
        out = out.unionByName(p)
    return out
