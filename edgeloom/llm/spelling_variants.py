"""Spelling variants: words one edit away from a far more frequent one.

Two words are near if they differ by exactly one inserted, deleted or replaced character. All near
pairs are found by joining chunks of words, asymmetrically:

1. The shorter word is cut into two disjoint halves. One edit leaves one of them whole, at its place
   or shifted by one. Halves alone are shared by thousands of words, so the quarter of the other half
   that the edit leaves alone belongs to the key as well: a word has four such keys, each without one
   of its quarters.
2. The longer word gives its grams at the same places, for its own length and for one less.
3. Words that share a key are compared. Those one edit apart are near.

A key leaves out a quarter of a word, so few words share one, however many words there are.

Tables of words are small as files but many times larger once each word has its keys. All joins are
therefore merge joins: Spark would judge by the files, and send such a table whole through the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.storage import new_work_dir, write_table

#: Words need this many characters, and this many occurrences in all texts.
SHORTEST, RAREST = 5, 3
#: A word's frequent form has at least this many times its occurrences.
TIMES_AS_FREQUENT = 2

#: By Latin-1 code: letters, with A-Z lower-cased, and a space for anything else.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def latin_words(text: str | None) -> list[bytes]:
    """Maximal runs of A-Z, a-z and U+00C0 to U+00FF in Latin-1, with only A-Z lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: occurrences of every word in the ``text`` column; null texts hold none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: Counter[bytes] = Counter()
            for text in batch.column(0).to_pylist():
                held.update(latin_words(text))
            words = pa.array([word.decode("latin-1") for word in held], pa.string())
            yield pa.RecordBatch.from_arrays([words, pa.array(held.values(), pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _keys(word: Column, length: Column, cut_for: Column) -> Column:
    """Four keys: the word without one of its quarters, as cut for words of length ``cut_for``."""
    made = []
    for k in range(4):
        start, end = (F.floor(cut_for * i / 4).cast("int") for i in (k, k + 1))
        rest = F.substring(word, end + 1 + length - cut_for, length)
        made.append(F.xxhash64(F.lit(k), cut_for, F.substring(word, F.lit(1), start), rest))
    return F.array(*made)


def near_pairs(words: DataFrame) -> DataFrame:
    """``a, n_a, b, n_b``: every pair of near words once, with ``a`` the shorter or smaller one."""
    length = F.length("word")
    one = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode(_keys(F.col("word"), length, length)).alias("key"))
    both = F.concat(_keys(F.col("word"), length, length), _keys(F.col("word"), length, length - 1))
    other = words.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.explode(both).alias("key"))
    longer = F.length("b") - F.length("a")
    found = one.join(other.hint("merge"), "key").where((longer == 1) | ((longer == 0) & (F.col("a") < F.col("b"))))
    return found.where(F.levenshtein("a", "b", 1) == 1).select("a", "n_a", "b", "n_b").distinct()


def _with_roots(forms: DataFrame, work: str) -> DataFrame:
    """``word, root`` for ``word, form``: the end of each chain, whose known part doubles each time."""
    roots, k = write_table(forms.select("word", F.col("form").alias("root")), f"{work}/roots-0"), 0
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead.hint("merge"), "root", "left_semi").isEmpty():
            return roots
        k += 1
        roots = write_table(
            roots.join(ahead.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"{work}/roots-{k}"
        )


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST,
                      times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the texts that is long and frequent enough.

    ``form`` is the near word with the most occurrences (of equal ones, the first in code-point
    order) if it has at least ``times`` the word's own, else null. ``root`` is where following
    forms ends: the word itself without a form. ``n_near`` counts near words. ``shortest`` is at
    least 4. Only ``text`` is read, so other columns may have any name; null and empty texts hold no
    words, repeated rows count each time, and an empty table gives an empty result.
    """
    work = new_work_dir(docs.sparkSession, "spelling")
    words = write_table(word_counts(docs).where((F.length("word") >= shortest) & (F.col("n") >= rarest)), f"{work}/words")
    pairs = write_table(near_pairs(words), f"{work}/pairs")
    directed = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("m")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("m"))
    )
    best = directed.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("m")).alias("order"), "near")).alias("best")
    )
    chosen = -F.col("best.order") >= times * F.col("n")
    formed = write_table(
        words.join(best.hint("merge"), "word", "left").select(
            "word", F.when(chosen, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), F.when(chosen, -F.col("best.order")).alias("form_n"),
        ),
        f"{work}/formed",
    )
    roots = _with_roots(formed.where(F.col("form").isNotNull()), work)
    return formed.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
