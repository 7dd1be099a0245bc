"""Mixing sources to target weights, with no source repeated more than a set number of times.

Every source gets its weight's share of the mix. Sources whose share exceeds ``max_epochs``
times their size are clamped there, and what they can't use goes to the others by weight,
until none is above its limit. A document is then taken as many whole times as its source
needs, and a seeded choice of documents once more. The last of these gives only the words that are
still missing, so every source meets its target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.operators.ordering import with_positions
from edgeloom.storage import new_work_dir, write_table

#: Groups into which a source's documents are dealt by hash, to find where its last epoch ends.
HASH_GROUPS = 4096


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_key(source: Column) -> Column:
    """A source as a key that is never null and sorts by code point, with null last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """``sources`` (one row per ``key``) with ``weight`` 1, 2, ... ``cycle`` and again from 1, by key."""
    placed = with_positions(sources, ["key"])
    return placed.withColumn("weight", (F.col("position") % cycle + 1).cast("double")).drop("position")


def fill_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """``key, source_size, weight`` with ``target``: capped shares that add up to all sizes.

    ``level`` is what one unit of weight receives. Each pass clamps the sources that are full at
    this level and raises it for the rest; it only rises, so this ends. Only the level and three
    sums reach the driver.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        clamped, open_weight = sources.agg(
            F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if not open_weight:
            level = math.inf
            break
        raised = (total - clamped) / open_weight
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    share = cap if math.isinf(level) else F.least(cap, F.col("weight") * F.lit(level))
    return sources.withColumn("target", share)


def mix_sources(docs: DataFrame, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, extra_words, taken`` per row of ``docs``.

    The mix takes a document's text ``copies`` times and then its first ``extra_words`` words. What
    a source gives differs from its target by a word at most. Null texts and texts without words have
    size 0 and take no part; a null source is a source of its own. Repeated rows count as separate
    documents.
    """
    work = new_work_dir(docs.sparkSession, "mix")
    pick = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = write_table(
        docs.select("doc_id", "source", source_key(F.col("source")).alias("key"), word_count(F.col("text")).alias("size"))
        .withColumns({"pick": pick, "part": F.pmod(pick, F.lit(HASH_GROUPS)).cast("int")}),
        f"{work}/sized",
    )
    parts = write_table(sized.groupBy("key", "part").agg(F.sum("size").alias("part_size")), f"{work}/parts")
    sources = write_table(
        cyclic_weights(parts.groupBy("key").agg(F.sum("part_size").alias("source_size"))), f"{work}/sources"
    )
    targets = fill_targets(sources, max_epochs).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    )
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("offset", F.coalesce(F.sum("part_size").over(before), F.lit(0))).join(targets, "key")
    inside = Window.partitionBy("key", "part").orderBy("pick", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    placed = sized.withColumn("upto", F.sum("size").over(inside)).join(offsets, ["key", "part"])
    last_epoch = F.round(F.col("target")) - F.col("whole") * F.col("source_size")
    missing = F.least(F.greatest(last_epoch - F.col("offset") - F.col("upto") + F.col("size"), F.lit(0)), F.col("size"))
    again = (F.col("missing") > 0) & (F.col("missing") == F.col("size"))
    return placed.withColumn("missing", missing.cast("bigint")).select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.col("whole") + again.cast("bigint")).otherwise(0).cast("bigint").alias("copies"),
        F.when(again, 0).otherwise(F.col("missing")).cast("bigint").alias("extra_words"),
        (F.col("whole") * F.col("size") + F.col("missing")).cast("bigint").alias("taken"),
    )


def mixed_texts(docs: DataFrame, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """The mix itself: the rows of ``docs`` as often as it takes them, with ``epoch`` from 0 on.

    The last repetition of a document may hold only its first words.
    """
    plan = mix_sources(docs, max_epochs, seed).where("taken > 0").select(
        F.col("doc_id").alias("_id"), F.col("copies").alias("_copies"), F.col("extra_words").alias("_extra")
    ).dropDuplicates(["_id"])
    epochs = F.sequence(F.lit(0), (F.col("_copies") - F.when(F.col("_extra") > 0, 0).otherwise(1)).cast("int"))
    taken = docs.drop("epoch").join(plan, docs["doc_id"].eqNullSafe(plan["_id"])).withColumn("epoch", F.explode(epochs))
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    part = F.array_join(F.slice(words, F.lit(1), F.col("_extra").cast("int")), "")
    text = F.when(F.col("epoch") == F.col("_copies"), part).otherwise(F.col("text"))
    return taken.withColumn("text", text).select(*[c for c in docs.columns if c != "epoch"], "epoch")
