"""Helpers of the trained operators: held-out rows, bounded training samples, added columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts in which the rows of a label are thinned out before they meet.
SAMPLE_PARTS = 64


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring: a fixed quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bounded_sample(labelled: DataFrame, label: str, per_label: int, seed: int) -> list:
    """At most ``per_label`` rows of each label, chosen by a hash of the text.

    Spark keeps only that many rows of a label in every task before it shuffles them. They are
    thinned out in ``SAMPLE_PARTS`` parts first, so the last step reads a bounded number of rows
    however many tasks there are.
    """
    rows = labelled.where(F.col(label).isNotNull() & (F.length("text") > 0)).withColumn(
        "_part", F.pmod(F.xxhash64("text"), F.lit(SAMPLE_PARTS))
    )
    for keys in ([label, "_part"], [label]):
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("text", F.lit(seed)), "text")
        rows = rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_label).drop("_rank")
    return rows.drop("_part").orderBy(label, "text").collect()


def sample_by_id(docs: DataFrame, labels: DataFrame, label: str, per_label: int, seed: int, longest: int) -> list:
    """As ``bounded_sample``, for texts of ``docs`` whose labels stand in a table of their own.

    Both tables have ``doc_id``. Rows are chosen by id and hashes alone, so no text that isn't chosen
    is shuffled. Texts over ``longest`` characters aren't chosen. Rows that agree in id and text
    count once.
    """
    text = F.xxhash64("text")
    keys = docs.where(F.length("text").between(1, longest)).select(
        "doc_id", text.alias("_text"), F.xxhash64("text", F.lit(seed)).alias("_order")
    )
    rows = keys.join(labels.where(F.col(label).isNotNull()).select("doc_id", label), "doc_id").withColumn(
        "_part", F.pmod("_text", F.lit(SAMPLE_PARTS))
    ).distinct()
    for parts in ([label, "_part"], [label]):
        order = Window.partitionBy(*parts).orderBy("_order", "_text", "doc_id")
        rows = rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_label).drop("_rank")
    chosen = F.broadcast(rows.select("doc_id", "_text", label))  # at most per_label rows of each label
    found = docs.select("doc_id", "text", text.alias("_text")).join(chosen, ["doc_id", "_text"])
    return found.groupBy("doc_id", "_text", label).agg(F.first("text").alias("text")).orderBy(label, "text").collect()


def with_scores(docs: DataFrame, columns: str, score: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``docs`` with further columns, computed from the ``text`` column of each Arrow batch.

    ``columns`` is their schema string. A column of ``docs`` with the same name is replaced.
    """
    names = [part.split()[0] for part in columns.split(",")]
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=[*batch.schema.names, *names])

    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), columns])
    return kept.mapInArrow(run, fields)
