"""Exact duplicates of texts, with frequent ones removed before the shuffle.

Texts are equal when they match after A-Z is lower-cased. A Misra-Gries summary of every
partition proposes the digests that may be frequent. Their exact counts and surviving rows are
then computed and broadcast, so the copies of a hot text are settled where they are read. All
other digests hold a small share of the rows each, and go through an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.storage import new_work_dir, write_table

#: Counters of a summary. The broadcast holds at most one digest more than this.
COUNTERS = 1000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z lower-cased, as lowercase hex; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER).cast("binary"), 256)


def shrink_summary(counts: dict[str, int], counters: int) -> dict[str, int]:
    """Cuts a summary to ``counters`` entries, lowering each by the largest count cut off."""
    if len(counts) <= counters:
        return counts
    off = sorted(counts.values(), reverse=True)[counters]
    return {k: v - off for k, v in counts.items() if v > off}


def frequent_digests(digests: DataFrame, rows: int, counters: int = COUNTERS) -> DataFrame:
    """``digest`` of every text that holds over ``2 / (counters + 1)`` of the rows, and maybe others.

    Summaries undercount by ``rows / (counters + 1)`` in all, and their counts add up to at most
    ``rows``, so no more than ``counters + 1`` digests can reach the bound that is asked for.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, int] = {}
        for batch in batches:
            for one in pc.value_counts(batch.column(0)).to_pylist():
                held[one["values"]] = held.get(one["values"], 0) + one["counts"]
            held = shrink_summary(held, counters)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], names=["digest", "seen"]
        )

    summaries = digests.select("digest").mapInArrow(summarise, "digest string, seen bigint")
    return summaries.groupBy("digest").agg(F.sum("seen").alias("seen")).where(
        F.col("seen") >= max(2.0, rows / (counters + 1))
    ).select("digest")


def exact_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest ``doc_id`` stays, null ids last. Of rows that agree
    in text and id, one stays. Null texts are equal to empty ones.
    """
    work = new_work_dir(docs.sparkSession, "exact-copies")
    digests = write_table(
        docs.select("doc_id", text_digest(F.col("text")).alias("digest")).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        f"{work}/digests",
    )
    best, size = F.max(F.struct("doc_id", "row")), F.count(F.lit(1))
    frequent = frequent_digests(digests, digests.count(), counters)
    winners = write_table(
        digests.join(F.broadcast(frequent), "digest").groupBy("digest").agg(best.alias("best"), size.alias("group_size")),
        f"{work}/winners",
    )
    group = Window.partitionBy("digest")
    hot = digests.join(F.broadcast(winners), "digest")
    rest = digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti").withColumns(
        {"best": best.over(group), "group_size": size.over(group)}
    )
    return hot.unionByName(rest).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    key = lambda digest: F.concat_ws("|", digest, F.col("doc_id").cast("string"))
    kept = exact_copies(docs).where("kept").select(key(F.col("text_sha256")).alias("_key"))
    keyed = docs.withColumn("_key", key(text_digest(F.col("text"))))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)
