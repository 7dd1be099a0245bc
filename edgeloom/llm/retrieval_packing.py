"""Packs documents into training sequences, each document followed by those most like it.

A model that reads a sequence of related documents learns to use what stood before. So every sequence
starts with a seed document, and a lexical search (BM25) returns the unused documents nearest to it,
which fill the sequence in that order. The last one is cut where the sequence is full, and its rest
starts the next.

1. *Tokenize.* Every text becomes token ids with an end id. The ids serve as the search's terms, so
   the table of document frequencies, counted over all documents, has a fixed size.
2. *Shard.* Documents are dealt to shards of about ``SHARD_TOKENS`` tokens by the smallest hash of
   their terms, which like documents often share. A hash that more documents share than a shard
   holds is spread over several shards.
3. *Pack.* One task indexes a shard and packs it. Only the last sequence of a shard can need padding,
   about one token in a thousand.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.text_arrays import mix
from edgeloom.llm.word_tokens import word_tokens
from edgeloom.storage import new_work_dir, write_table

SEQUENCE_TOKENS = 2048
SHARD_TOKENS = 1 << 20
#: Groups of documents by smallest hash; shards are made up of whole groups or of parts of one.
GROUPS = 4096
#: Saturation of repeated terms, and weight of the document's length.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: A term is common if more than one in so many documents holds it.
COMMON = 16


def _packed(ids: np.ndarray) -> bytes:
    return pa.compress(ids.tobytes(), codec="zstd", asbytes=True)


def _unpacked(blob: bytes, count: int, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(pa.decompress(blob, count * np.dtype(kind).itemsize, codec="zstd"), kind)


def _terms(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids of a document, and how often each occurs."""
    ids = np.sort(ids, kind="stable")
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    return ids[first], np.diff(np.append(first, len(ids)))


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id, n_tokens, bits, near, ids`` of every row; ``near`` is like for documents that share terms."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(shared.value)
        rank = mix(np.arange(words.tokenizer.get_vocab_size(), dtype=np.uint64))
        for batch in batches:
            count, near, blobs = [], [], []
            for ids in words.texts(batch.column(1).to_pylist()):
                near.append(int(rank[ids].min() % np.uint64(GROUPS)) if len(ids) else 0)
                count.append(len(ids) + 1)
                blobs.append(_packed(np.append(ids, words.type(end_id))))
            bits = pa.array(np.full(len(count), 8 * np.dtype(words.type).itemsize, np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(count, pa.int64()), bits, pa.array(near, pa.int32()), pa.array(blobs, pa.binary())],
                names=["doc_id", "n_tokens", "bits", "near", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens bigint, bits int, near int, ids binary")


def document_frequencies(tokens: DataFrame) -> dict[int, int]:
    """Documents that hold each token id; no more entries than the vocabulary has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            for blob, count, bits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                terms, _ = _terms(_unpacked(blob, count, f"u{bits // 8}"))
                if terms[-1] >= len(seen):
                    seen = np.pad(seen, (0, int(terms[-1]) + 1 - len(seen)))
                seen[terms] += 1
        terms = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(seen[terms])], names=["term", "n"])

    found = tokens.select("ids", "n_tokens", "bits").mapInArrow(run, "term bigint, n bigint")
    return {row["term"]: row["n"] for row in found.groupBy("term").agg(F.sum("n").alias("n")).collect()}


def _shards(tokens: DataFrame, shard_tokens: int) -> DataFrame:
    """``near, first, parts``: the shards that each group of documents is dealt to; at most ``GROUPS`` rows."""
    rows, shard, held = [], 0, 0
    for near, size in sorted(map(tuple, tokens.groupBy("near").agg(F.sum("n_tokens")).collect())):
        parts = -(-size // shard_tokens)
        if held and held + size > shard_tokens:
            shard, held = shard + 1, 0
        rows.append((near, shard, parts))
        if parts > 1:
            shard, held = shard + parts, 0
        else:
            held += size
    return tokens.sparkSession.createDataFrame(rows, "near int, first bigint, parts bigint")


class Index:
    """An inverted index of some documents with BM25 weights.

    Terms in more than one of ``COMMON`` documents have a weight for every document, in a row of their
    own; others list the documents that hold them.
    """

    def __init__(self, docs: np.ndarray, terms: Sequence[np.ndarray], counts: Sequence[np.ndarray], size: np.ndarray,
                 rarity: np.ndarray) -> None:
        own = [terms[d] for d in docs]
        doc = np.repeat(np.arange(len(docs)), [len(t) for t in own])
        term, count = np.concatenate(own), np.concatenate([counts[d] for d in docs])
        long = (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * size[docs] / size.mean())[doc]
        weight = rarity[term] * count * (SATURATION + 1) / (count + SATURATION * long)
        held = np.bincount(term, minlength=len(rarity))
        common = np.flatnonzero(held * COMMON > len(docs))
        self.row = np.full(len(rarity), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), len(docs)), np.float32)
        row = self.row[term]
        rare = row < 0
        self.rows[row[~rare], doc[~rare]] = weight[~rare]
        order = np.flatnonzero(rare)
        order = order[np.argsort(term[order], kind="stable")]
        self.docs, self.doc, self.weight = docs, doc[order], weight[order]
        self.length = np.where(self.row < 0, held, 0)
        self.ends = np.cumsum(self.length)

    def ranked(self, query: np.ndarray) -> np.ndarray:
        """All documents of the index, those most like a document with these terms first."""
        row, length = self.row[query], self.length[query]
        at = np.arange(length.sum()) + np.repeat(self.ends[query] - np.cumsum(length), length)
        score = np.bincount(self.doc[at], self.weight[at], len(self.docs)) + self.rows[row[row >= 0]].sum(axis=0)
        return self.docs[np.argsort(-score, kind="stable")]


def pack_shard(texts: list[np.ndarray], rarity: np.ndarray, most: int) -> list[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` of every piece, for documents as token ids.

    ``rarity`` is the weight of each term. All sequences but the last are full.
    """
    terms, counts = zip(*map(_terms, texts), strict=True)
    size = np.array([len(ids) for ids in texts])
    unused, pieces = np.ones(len(texts), bool), []
    index, sequence, filled, seed = None, 0, 0, 0
    while unused.any():
        if filled == 0:
            nearest = [int(np.argmax(unused))]
        else:
            left = np.flatnonzero(unused)
            if index is None or 2 * len(left) < len(index.docs):
                index = Index(left, terms, counts, size, rarity)
            nearest = index.ranked(terms[seed]).tolist()
        begun = sequence
        for doc in nearest:
            if not unused[doc]:
                continue
            unused[doc], start = False, 0
            while start < size[doc]:
                length = min(most - filled, int(size[doc]) - start)
                pieces.append((doc, start, length, sequence, filled))
                start, filled = start + length, filled + length
                if filled == most:
                    sequence, filled = sequence + 1, 0
            if sequence > begun or len(nearest) == 1:  # what stands in the sequence now is the seed's
                seed = doc
                break
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, most: int = SEQUENCE_TOKENS,
                   shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """``doc_id, start, length, doc_tokens, sequence_id, offset, token_ids`` of every piece of every document.

    ``tokenizer`` is the text of a tokenizer file, and ``end_id`` follows each document's ids. A piece
    holds ``length`` ids of its document from ``start`` on, as little-endian unsigned 32-bit numbers,
    and stands at ``offset`` of its sequence. Sequences hold ``most`` tokens, but for the last of a
    shard. Null and empty texts are documents of the end id alone. Repeated rows are documents of their
    own, and other columns don't matter. A text longer than a sequence fills several in a row. An empty
    table gives an empty result.
    """
    work = new_work_dir(docs.sparkSession, "packing")
    tokens = write_table(
        tokenized(docs, tokenizer, end_id).withColumn("row", F.monotonically_increasing_id()), f"{work}/tokens"
    )
    seen = document_frequencies(tokens)
    rarity = np.zeros(max(seen, default=0) + 1)
    often = np.array(list(seen.values()), float)
    rarity[list(seen)] = np.log1p((tokens.count() - often + 0.5) / (often + 0.5))
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("row")
        blobs, count, bits = (rows.column(c).to_pylist() for c in ("ids", "n_tokens", "bits"))
        texts = [_unpacked(blob, n, f"u{b // 8}") for blob, n, b in zip(blobs, count, bits, strict=True)]
        pieces = pack_shard(texts, shared.value, most)
        doc, start, length, sequence, offset = np.array(pieces, np.int64).T
        ids = [texts[d][s : s + n].astype("<u4").tobytes() for d, s, n, *_ in pieces]
        return pa.table({
            "doc_id": rows.column("doc_id").take(pa.array(doc)), "start": start, "length": length,
            "doc_tokens": rows.column("n_tokens").take(pa.array(doc)),
            "sequence_id": (rows.column("shard")[0].as_py() << 32) + sequence, "offset": offset, "token_ids": pa.array(ids, pa.binary()),
        })

    shard = F.col("first") + F.pmod(F.xxhash64("row"), F.col("parts"))
    dealt = tokens.join(F.broadcast(_shards(tokens, shard_tokens)), "near").select(
        shard.alias("shard"), "row", "doc_id", "n_tokens", "bits", "ids"
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("shard").applyInArrow(
        pack, f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, token_ids binary"
    )
