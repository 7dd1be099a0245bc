"""Documents that repeat benchmark items, found by latent semantic retrieval.

Benchmark items are cut into passages and turned into TF-IDF vectors, with term frequencies
counted over all documents. Passages are taken in groups of ``DIMENSIONS``, and the singular value
decomposition of a group's vectors gives its latent space. It has as many dimensions as the group
has passages, so every passage keeps its whole vector. Overlapping windows of every document are
projected into it. Candidates are windows near a passage by cosine, and those that hold ``HELD`` of
its weight, whatever else they hold: a short item copied word for word always is one. A candidate
is accepted if the longest common subsequence of words covers ``COPIED`` of the passage, or
``REWORDED`` of it and the item's answer, its last sentence, is there word for word.

Only terms that occur in benchmark items carry weight: others add nothing to any product with a
passage. The items are the query set. They are handled in blocks of at most ``BLOCK_ITEMS``, so
what tasks hold is bounded however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.text_arrays import NOT_ALPHANUMERIC, split_words, text_slices

#: Words of a passage at most, words from one window to the next, and strides in a window.
PASSAGE, STRIDE, STRIDES = 40, 10, 5
#: Passages that share a latent space, and its dimensions.
DIMENSIONS = 96
#: Least cosine of a candidate window, or least share of the passage's weight in it.
NEAR, HELD = 0.65, 0.9
COPIED, REWORDED = 0.8, 0.6
BLOCK_ITEMS = 2000


@dataclass
class Space:
    """The latent space of a group of passages."""

    first: int  # the group's first passage
    row: np.ndarray  # row of ``basis`` for each term; the last row is for all others
    basis: np.ndarray  # (terms of the group + 1, dimensions), weighted
    targets: np.ndarray  # (passages, dimensions), of length 1
    weight: np.ndarray  # length of each passage's vector before that


@dataclass
class Passages:
    """Passages of some benchmark items, and their latent spaces once they are fitted."""

    item: list  # item id of each passage
    words: list[np.ndarray]  # word hashes of each passage
    answer: list[np.ndarray]  # those of the item's last sentence
    terms: np.ndarray  # distinct hashes, sorted
    weight: np.ndarray = field(default_factory=lambda: np.zeros(0))
    spaces: list[Space] = field(default_factory=list)

    def term_of(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each word in ``terms``, or -1."""
        if not len(self.terms):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)

    def vectors(self, first: int, last: int) -> np.ndarray:
        """TF-IDF vectors of some passages."""
        rows = np.zeros((last - first, len(self.terms)), np.float32)
        for i in range(first, last):
            np.add.at(rows[i - first], self.term_of(self.words[i]), 1)
        return rows * self.weight


def read_passages(items: list[tuple[object, str | None]]) -> Passages:
    """Cuts items into passages; items without words have none."""
    ids, words, answers = [], [], []
    for item, text in items:
        own = next(text_slices(pa.array([text or ""], pa.large_string())))
        found = split_words(own, NOT_ALPHANUMERIC)
        if not len(found.hashes):
            continue
        stops = [m for m in range(1, len(found.starts))
                 if any(chr(c) in ".!?\n" for c in own.data[found.ends[m - 1] : found.starts[m]])]
        answer = found.hashes[stops[-1] if stops else 0 :]
        pieces = -(-len(found.hashes) // PASSAGE)
        for piece in np.array_split(found.hashes, pieces):
            ids.append(item)
            words.append(piece)
            answers.append(answer)
    return Passages(ids, words, answers, np.unique(np.concatenate(words)) if words else np.zeros(0, np.uint64))


def term_weights(docs: DataFrame, passages: Passages) -> np.ndarray:
    """Inverse document frequency of every term over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(len(passages.terms), np.int64), 0
        for batch in batches:
            for part in text_slices(batch.column(0)):
                found = split_words(part, NOT_ALPHANUMERIC)
                term = passages.term_of(found.hashes)
                doc = np.repeat(np.arange(len(part.offsets) - 1), np.diff(found.bounds))
                there = np.zeros((len(part.offsets) - 1, len(passages.terms) + 1), bool)
                there[doc, term] = True
                seen += there[:, :-1].sum(axis=0)
                texts += len(there)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, len(seen))), pa.array(np.append(texts, seen))], names=["term", "texts"]
        )

    rows = docs.select("text").mapInArrow(count, "term bigint, texts bigint").groupBy("term").agg(F.sum("texts")).collect()
    counts = np.zeros(len(passages.terms) + 1)
    for term, texts in rows:
        counts[term] = texts
    return np.log((counts[-1] + 1) / (counts[:-1] + 1)).astype(np.float32) + np.float32(0.05)


def fit_spaces(passages: Passages) -> list[Space]:
    """The latent space of every group of passages: all right singular vectors of the group."""
    spaces, count = [], len(passages.item)
    for first in range(0, count, DIMENSIONS):
        own = passages.vectors(first, min(first + DIMENSIONS, count))
        terms = np.flatnonzero(own.any(axis=0))
        weight = np.maximum(np.linalg.norm(own, axis=1), 1e-9)
        targets = own[:, terms] / weight[:, None]
        basis = np.linalg.svd(targets, full_matrices=False)[2].T
        row = np.full(len(passages.terms) + 1, len(terms), np.int32)
        row[terms] = np.arange(len(terms))
        weighted = np.concatenate([basis * passages.weight[terms, None], np.zeros((1, basis.shape[1]))])
        spaces.append(Space(first, row, weighted.astype(np.float32), targets @ basis, weight))
    return spaces


def common_subsequence(passage: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, with a bit for each word of the passage."""
    places: dict[int, int] = {}
    for i, word in enumerate(passage.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(passage)) - 1
    row = full
    for word in text.tolist():
        match = row & places.get(word, 0)
        if match:
            row = ((row + match) | (row - match)) & full
    return len(passage) - row.bit_count()


def _contains(text: np.ndarray, run: np.ndarray) -> bool:
    starts = np.flatnonzero(text[: len(text) - len(run) + 1] == run[0]) if len(run) <= len(text) else []
    return any(np.array_equal(text[a : a + len(run)], run) for a in starts)


def find_overlaps(texts: pa.Array, passages: Passages) -> list[tuple[int, int, float]]:
    """``(text, passage, share)`` of every accepted pair."""
    accepted = []
    if not passages.item:
        return accepted
    distinct = [set(words.tolist()) for words in passages.words]
    for part in text_slices(texts):
        found = split_words(part, NOT_ALPHANUMERIC)
        count = np.diff(found.bounds)
        strides = -(-count // STRIDE)
        doc = np.repeat(np.arange(len(count)), strides)
        if not len(doc):
            continue
        k = np.arange(len(doc)) - np.repeat(np.cumsum(strides) - strides, strides)
        start = found.bounds[doc] + k * STRIDE
        last = np.minimum(np.arange(len(doc)) + STRIDES, np.cumsum(strides)[doc])
        # The terms of each stride; the last stride of a text is filled up with -1.
        places = start[:, None] + np.arange(STRIDE)
        terms = np.append(passages.term_of(found.hashes), -1)
        terms = terms[np.where(places < found.bounds[doc + 1][:, None], places, len(terms) - 1)].T
        done = set()
        for space in passages.spaces:
            sums = np.zeros((len(doc), space.basis.shape[1]), np.float32)
            for own in terms:
                sums += space.basis[space.row[own]]
            total = np.zeros((len(sums) + 1, sums.shape[1]), np.float64)
            np.cumsum(sums, axis=0, out=total[1:])
            windows = (total[last] - total[:-1]).astype(np.float32)
            least = NEAR * np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-9)
            for i in range(0, len(doc), 4096):
                near = windows[i : i + 4096] @ space.targets.T
                at, around = -1, set()
                for w, p in np.argwhere(near >= np.minimum(least[i : i + 4096], HELD * space.weight)).tolist():
                    d, p = int(doc[i + w]), p + space.first
                    if (d, p) in done:
                        continue
                    if w != at:
                        at, a = w, int(start[i + w])
                        text = found.hashes[max(int(found.bounds[d]), a - PASSAGE) :
                                            min(int(found.bounds[d + 1]), a + STRIDE * STRIDES + PASSAGE)]
                        around = set(text.tolist())
                    words = passages.words[p]
                    if len(distinct[p] & around) < REWORDED * len(distinct[p]):
                        continue
                    share = common_subsequence(words, text) / len(words)
                    if share >= COPIED or share >= REWORDED and _contains(text, passages.answer[p]):
                        done.add((d, p))
                        accepted.append((part.first + d, p, share))
    return accepted


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, overlap`` for every document that repeats a benchmark item.

    ``overlap`` is the largest share of a passage of the item that the document holds in order.
    Null and empty texts repeat nothing, and without benchmark items the result is empty. Rows
    that are repeated in either table count once.
    """
    id_type, item_type = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select("item_id", "text").where(F.length("text") > 0).distinct()
    blocks = -(-items.count() // BLOCK_ITEMS) or 1
    result = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        passages = read_passages([tuple(r) for r in own.orderBy("item_id", "text").collect()])
        if passages.item:
            passages.weight = term_weights(docs, passages)
            passages.spaces = fit_spaces(passages)

        def search(batches: Iterator[pa.RecordBatch], passages: Passages = passages) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = find_overlaps(batch.column("text"), passages)
                at = pa.array([x[0] for x in found], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(at), pa.array([passages.item[x[1]] for x in found], kind),
                     pa.array([x[2] for x in found], pa.float64())], names=["doc_id", "item_id", "overlap"])

        kind = pa.int64() if item_type == "bigint" else pa.int32() if item_type == "int" else pa.string()
        pairs = docs.select("doc_id", "text").mapInArrow(search, f"doc_id {id_type}, item_id {item_type}, overlap double")
        result = pairs if result is None else result.unionByName(pairs)
    return result.groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"))


def drop_overlapping(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark item."""
    found = benchmark_overlaps(docs, benchmark).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_found"]), "left_anti")
