"""Repeated runs of lines, deleted after their first occurrence.

Lines in a row make a passage if there are two of them or more with ten words in all, and so does
one long line. Every passage is joined with its first occurrence, in order of document and line, and
the lines of later ones are deleted. A longer run consists of such passages, so it goes as a whole.
Runs of fewer words, such as closing brackets, stay. Each passage meets one row only, so a line
that is everywhere costs no more than others. All steps are built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.storage import new_work_dir, write_table

#: Words that make one line a passage.
LONG_LINE = 50
#: Words that a shorter run needs to be a passage.
SHORTEST = 10


def _lines(text: Column) -> Column:
    """Lines that aren't blank: their number in the text, a hash, and their number of words."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x, i: F.struct(i.alias("line"), F.trim(x).alias("x")))
    return F.transform(
        F.filter(lines, lambda s: F.length(s["x"]) > 0),
        lambda s: F.struct(s["line"].alias("line"), F.xxhash64(s["x"]).alias("hash"),
                           F.size(F.split(s["x"], r"\s+")).alias("words")),
    )


def _first_words(lines: Column) -> Column:
    """The passage that the first lines make, as many as hold ``SHORTEST`` words."""
    none = F.struct(F.lit(0).alias("words"), F.lit(0).cast("bigint").alias("passage"), F.array().cast("array<int>").alias("numbers"))
    return F.aggregate(lines, none, lambda got, x: F.when(got["words"] >= SHORTEST, got).otherwise(F.struct(
        (got["words"] + x["words"]).alias("words"), F.xxhash64(got["passage"], x["hash"]).alias("passage"),
        F.concat(got["numbers"], F.array(x["line"])).alias("numbers"))))


def _passages(docs: DataFrame) -> DataFrame:
    """``passage, doc_id, doc, at, until, numbers``: every passage, its place, and the numbers of its lines.

    Two lines with too few words take in the lines after them, and once more those before them, so
    that every line of a repeated run lies in a passage within the run.
    """
    two = F.arrays_zip(F.slice("lines", 1, F.greatest(F.size("lines") - 1, F.lit(0))).alias("a"),
                       F.slice("lines", 2, F.size("lines")).alias("b"))

    def of_pair(p: Column, i: Column) -> Column:
        words, begin = p["a"]["words"] + p["b"]["words"], F.greatest(i + 3 - SHORTEST, F.lit(1))
        pair = F.struct(words.alias("words"), F.xxhash64(p["a"]["hash"], p["b"]["hash"]).alias("passage"),
                        F.array(p["a"]["line"], p["b"]["line"]).alias("numbers"))
        wider = F.array(_first_words(F.slice("lines", i + 1, F.lit(SHORTEST))), _first_words(F.reverse(F.slice("lines", begin, i + 3 - begin))))
        return F.when(words >= SHORTEST, F.array(pair)).otherwise(wider)

    long = F.transform(F.filter("lines", lambda x: x["words"] >= LONG_LINE), lambda x: F.struct(
        x["words"].alias("words"), x["hash"].alias("passage"), F.array(x["line"]).alias("numbers")))
    made = docs.where(F.size("lines") > 0).select("doc_id", "doc", F.inline(F.concat(F.flatten(F.transform(two, of_pair)), long)))
    return made.where(F.col("words") >= SHORTEST).select(
        "passage", "doc_id", "doc", F.array_min("numbers").alias("at"), F.array_max("numbers").alias("until"), "numbers")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc, removed``: numbers of the lines of each document that repeat an earlier run.

    Where a run repeats itself with lines in common, those of its first occurrence stay.

    ``doc`` is the hash that ``line_key`` gives for a row.
    """
    work = new_work_dir(docs.sparkSession, "repeated-lines")
    keyed = docs.select("doc_id", line_key().alias("doc"), _lines(F.col("text")).alias("lines"))
    keyed = write_table(keyed, f"{work}/lines")
    passages = write_table(_passages(keyed), f"{work}/passages")
    first = write_table(
        passages.groupBy("passage").agg(F.min(F.struct("doc_id", "doc", "at", "until")).alias("first"), F.count(F.lit(1)).alias("seen"))
        .where("seen > 1").drop("seen"),
        f"{work}/first",
    )
    again = passages.join(first, "passage").where((F.col("doc") != F.col("first.doc")) | (F.col("at") != F.col("first.at")))
    kept = F.when(F.col("doc") == F.col("first.doc"), F.col("first.until")).otherwise(-1)
    gone = again.select("doc", kept.alias("kept"), F.explode("numbers").alias("line")).where("line > kept")
    return gone.groupBy("doc").agg(F.collect_set("line").alias("removed"))


def line_key() -> Column:
    """Identifies a row by id and text, so rows that repeat both count as one document."""
    return F.xxhash64("doc_id", "text")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated runs of lines, and with ``n_lines`` and ``n_removed``.

    Blank lines count for neither and stay. Null texts stay null. Documents come in order of
    ``doc_id``, null ids first.
    """
    found = repeated_lines(docs).select(F.col("doc").alias("_doc"), F.col("removed").alias("_removed"))
    joined = docs.withColumn("_key", line_key()).join(found, F.col("_key") == F.col("_doc"), "left")
    left = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains(F.col("_removed"), i))
    return joined.withColumns({
        "n_lines": F.coalesce(F.size(F.filter(F.split("text", "\n"), lambda x: F.length(F.trim(x)) > 0)), F.lit(0)),
        "n_removed": F.when(F.col("_removed").isNull(), 0).otherwise(F.size("_removed")),
        "text": F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")),
    }).select(*[c for c in docs.columns if c not in ("n_lines", "n_removed")], "n_lines", "n_removed")
