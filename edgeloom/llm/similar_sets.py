"""Groups of texts whose word shingles overlap, by joining parity sketches.

A text's set holds its distinct shingles (runs of ``SHINGLE`` words) as 64-bit hashes. Two texts
link when their sets' Jaccard similarity reaches ``PERCENT``. Then their sets differ in at most
``most_differences`` shingles, a bound that grows with their sizes only.

1. *Sketch.* The range of hashes is cut into parts, and each part's shingles are combined by XOR.
   A shingle in one text only changes one part. With more parts than two linked texts can have
   differences, they agree in several parts (the pigeonhole principle). Where texts can differ in
   many shingles, such parts would be so small that unlike texts agree in some. There, two
   independent cuts into fewer parts are used: differences fall on parts at random, and the chance
   that they leave no usable part alike in either cut is below one in ten million. The number of parts
   depends on the size band; texts near a band's edge are sketched for the bridge between two
   bands as well.
2. *Join.* Parts of at least ``STRONG`` shingles are joined by value. Weaker parts agree by chance
   too often and are left out, except for texts with so many of them that a link could be missed.
   Empty parts count only where differences could reach all others.
   Texts that share a part value are chained to the smallest of them, and the chains' connected
   groups hold every link.
3. *Verify.* Each group is cut into blocks of bounded size, and every pair of blocks is compared in
   one task: first by the Hamming distance of bit sketches, which never exceeds the number of
   differences, then by the sets themselves. A task returns the links that connect its texts, not
   all pairs.

Texts with equal sets count as one throughout, so a text that is copied often costs as much as one.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import cache
from math import exp

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.llm.text_arrays import mix, split_words, text_slices
from edgeloom.operators.components import connected_components
from edgeloom.storage import new_work_dir, write_table

SHINGLE = 4
PERCENT = 85
#: Shingles that a part needs to be joined by its value.
STRONG = 2
#: Parts that differences leave alike on average, at least, in each of two random cuts.
UNTOUCHED = 12
#: Work of a block: shingles, with this many counted on top for each text.
BLOCK_SHINGLES, TEXT_WEIGHT = 400_000, 800

_STEPS = np.array([0x9FB21C651E98DF25, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                   0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165], dtype=np.uint64)


def shingle_sets(texts: pa.Array, words: int = SHINGLE) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; texts of fewer words have one for all of them."""
    for part in text_slices(texts):
        found = split_words(part)
        n = len(found.hashes)
        runs = np.zeros(max(n - words + 1, 0), np.uint64)
        for k in range(words):
            runs += found.hashes[k : k + len(runs)] * _STEPS[k]
        runs = mix(runs)
        for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True):
            if b - a >= words:
                own = np.sort(runs[a : b - words + 1])
                yield own[np.append(True, own[1:] != own[:-1])]
            elif b > a:
                short = (found.hashes[a:b] * _STEPS[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mix(np.array([short], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def set_key(own: np.ndarray) -> int:
    """One number for a set; equal sets have equal keys."""
    if not len(own):
        return 0
    ends = np.array([own.sum(dtype=np.uint64), np.bitwise_xor.reduce(own), len(own)], np.uint64)
    return int(mix((mix(ends) * _STEPS[:3]).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def most_differences(sizes: int | np.ndarray, percent: int = PERCENT) -> int | np.ndarray:
    """Shingles in one of two linked sets only, at most, if their sizes add up to ``sizes``."""
    return (100 - percent) * sizes // (100 + percent)


def _band_edges() -> list[int]:
    """Smallest size of each band; every band reaches about half as far again."""
    edges = [1, 2, 3, 4]
    while edges[-1] < 1 << 40:
        edges.append(edges[-1] * 3 // 2)
    return edges


BAND_EDGES = _band_edges()


def _bands(size: int, percent: int) -> list[tuple[int, int]]:
    """Number and limit of the differences of each sketch that a set of this size needs.

    Bands have even numbers. The bridge between two bands has an odd number and holds the sizes
    that can link across their edge.
    """
    b = bisect_right(BAND_EDGES, size) - 1
    found = [(2 * b, most_differences(2 * (BAND_EDGES[b + 1] - 1), percent))]
    # The lower the percentage, the more edges lie between two sizes that can link.
    for k in range(1, bisect_right(BAND_EDGES, 100 * size // percent)):
        below = BAND_EDGES[k] - 1
        if percent * BAND_EDGES[k] <= 100 * size and percent * size <= 100 * below:
            found.append((2 * k + 1, most_differences(below + 100 * below // percent, percent)))
    return found


@cache
def cuts_for(limit: int) -> tuple[int, int, int]:
    """Number of cuts, parts of each, and weak parts that a cut can do without, for so many differences."""
    spare = 2 + limit // 5
    certain = limit + 1 + spare
    for parts in range(UNTOUCHED, certain):
        if parts * exp(-limit / parts) >= UNTOUCHED:
            return 2, parts, parts // 4
    return 1, certain, spare


def part_values(own: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Values to join by, for a sorted set; none if only an equal set can link with it."""
    made = []
    half = np.uint64(32)
    for band, limit in _bands(len(own), percent) if len(own) else []:
        if limit < 1:
            continue
        cuts, parts, spare = cuts_for(limit)
        for cut in range(cuts):
            # The second cut goes by the lower half of the hashes.
            hashes = np.sort((own << half) | (own >> half)) if cut else own
            name = np.uint64(band + 256 * cut)
            part = ((hashes >> half) * np.uint64(parts)) >> half
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            count = np.diff(np.append(starts, len(own)))
            value = np.bitwise_xor.reduceat(hashes, starts)
            tag = mix((part[starts] * np.uint64(512) + name) ^ _STEPS[4])
            strong = count >= STRONG
            made.append(mix(value[strong] ^ tag[strong]))
            if parts - int(strong.sum()) > spare:  # its weak parts alone could hold all that agrees
                made.append(mix(value[~strong] ^ tag[~strong] ^ _STEPS[5]))
                if len(starts) > limit:  # differences can't reach every part that holds a shingle
                    continue
                empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part[starts], assume_unique=True)
                made.append(mix(mix((empty * np.uint64(512) + name) ^ _STEPS[4]) ^ _STEPS[6]))
    return np.concatenate(made) if made else np.zeros(0, np.uint64)


def _set_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys = [], []
        for own in shingle_sets(batch.column("text"), words):
            sizes.append(len(own))
            keys.append(set_key(own))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())],
            names=["doc_id", "n_shingles", "set_key"],
        )


def _value_rows(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    done: set[int] = set()  # sets that this task has sketched: at most one for each text it reads
    for batch in batches:
        values, keys, held = [], [], 0
        for own in shingle_sets(batch.column("text"), words):
            key = set_key(own)
            if key in done:
                continue
            done.add(key)
            found = part_values(own, percent)
            values.append(found)
            keys.append(np.full(len(found), key, np.int64))
            held += len(found)
            if held > 200_000:
                yield _pairs(values, keys)
                values, keys, held = [], [], 0
        if values:
            yield _pairs(values, keys)


def _pairs(values: list[np.ndarray], keys: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(values).view(np.int64)), pa.array(np.concatenate(keys))], names=["value", "set_key"]
    )


def bit_sketch(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """Parity bits: every shingle flips one, so sketches differ in no more bits than sets do."""
    out = np.zeros((len(sets), bits), np.uint8)
    for i, own in enumerate(sets):
        out[i] = np.bincount((own % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(out, axis=1).view(np.uint64)


def connecting_links(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray,
                     percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect the sets as all links between ``first`` and ``second`` would.

    Both mark the sets to compare; the links name their positions.
    """
    size = np.array([len(s) for s in sets])
    bits = 1 << min(13, max(8, (8 * most_differences(2 * int(np.median(size)), percent)).bit_length()))
    sketch = bit_sketch(sets, bits)
    group = np.arange(len(sets))
    links = []
    for i in np.flatnonzero(first):
        met = first & (np.arange(len(sets)) < i) if second[i] else False
        others = np.flatnonzero(second & np.logical_not(met) & (group != group[i]))
        limit = most_differences(size[i] + size[others], percent)
        others, limit = (x[np.abs(size[others] - size[i]) <= limit] for x in (others, limit))
        apart = np.bitwise_count(sketch[others] ^ sketch[i]).sum(axis=1)
        near = np.argsort(apart, kind="stable")
        for j in others[near[apart[near] <= limit[near]]]:
            if group[i] == group[j]:
                continue
            both = np.concatenate([sets[i], sets[j]])
            both.sort(kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            if 100 * common >= percent * (len(both) - common):
                links.append((int(i), int(j)))
                group[group == group[j]] = group[i]
    return links


def similar_sets(docs: DataFrame, percent: int = PERCENT, words: int = SHINGLE) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own included.
    Texts that are null or hold no word link with nothing. Repeated rows get equal results, and a
    null id stands in no component but its text's.
    """
    work = new_work_dir(docs.sparkSession, "similar-sets")
    texts = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    profile = write_table(
        texts.mapInArrow(lambda b: _set_rows(b, words), f"doc_id {id_type}, n_shingles bigint, set_key bigint"),
        f"{work}/profile",
    )
    values = texts.select("text").mapInArrow(lambda b: _value_rows(b, words, percent), "value bigint, set_key bigint")
    same = Window.partitionBy("value")
    chained = values.withColumn("dst", F.min("set_key").over(same)).where(F.col("set_key") != F.col("dst"))
    chains = write_table(chained.select(F.col("set_key").alias("src"), "dst").distinct(), f"{work}/chains")
    groups = connected_components(chains, f"{work}/groups")
    members = profile.join(groups, profile["set_key"] == groups["id"]).groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("component").alias("group"), F.first("n_shingles").alias("n")
    )
    links = write_table(_verified_links(texts, write_table(members, f"{work}/members"), percent, words), f"{work}/links")
    linked = connected_components(links, f"{work}/linked").withColumnRenamed("id", "set_key")
    classed = profile.join(linked, "set_key", "left").withColumn(
        "class", F.coalesce(F.col("component"), F.col("set_key"))
    )
    smallest = write_table(
        classed.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("smallest")), f"{work}/smallest"
    )
    return classed.join(smallest, "class", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def _verified_links(texts: DataFrame, members: DataFrame, percent: int, words: int) -> DataFrame:
    """``src, dst``: set keys whose links connect each group of ``members`` as far as it is linked."""
    weight = F.col("n") + TEXT_WEIGHT
    groups = members.groupBy("group").agg(F.sum(weight).alias("weight"))
    large = F.col("weight") > BLOCK_SHINGLES
    packs = 1 + (groups.where(~large).agg(F.sum("weight")).first()[0] or 0) // BLOCK_SHINGLES
    # Large groups are compared by steps of size: a linked pair is in one step or in neighbours.
    step = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100.0 / percent))).cast("int")
    stepped = members.join(groups.select("group", large.alias("large")), "group").withColumn("step", step)
    blocks = stepped.where("large").groupBy("group", "step").agg(
        F.ceil(F.sum(weight) / BLOCK_SHINGLES).cast("int").alias("blocks")
    )
    beside = lambda by, name: blocks.select("group", (F.col("step") + by).alias("step"), F.col("blocks").alias(name))
    chosen = (
        stepped.join(blocks, ["group", "step"], "left")
        .join(beside(-1, "after"), ["group", "step"], "left")
        .join(beside(1, "before"), ["group", "step"], "left")
        .withColumn("block", F.coalesce(F.pmod(F.xxhash64("set_key"), F.col("blocks")), F.lit(0)).cast("int"))
        .withColumnRenamed("doc_id", "id")
        .select("id", "set_key", "group", "large", "step", "block", "blocks", "after", "before")
    )

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), words))
            own = pa.array([s.tobytes() for s in sets], pa.binary())
            # An id can stand on several texts; only the one with this set is meant.
            meant = pa.array([set_key(s) == k for s, k in zip(sets, batch.column("set_key").to_pylist(), strict=True)])
            columns = [own if name == "text" else batch.column(name) for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names).filter(meant)

    sets = texts.join(chosen, texts["doc_id"].eqNullSafe(chosen["id"])).select("text", *chosen.columns[1:]).mapInArrow(
        read_sets,
        "text binary, set_key bigint, group bigint, large boolean, step int, block int, blocks int, after int, before int",
    )
    # Small groups share a tile, whole. In large ones a tile is a pair of blocks.
    tile = lambda of, at, i, across, j: F.struct(
        of.alias("of"), at.alias("at"), i.alias("i"), across.alias("across"), j.alias("j")
    )
    zero, one, up_to = F.lit(0), F.lit(1), lambda n: F.sequence(F.lit(0), n - 1)
    block, at, of = F.col("block"), F.col("step"), F.col("group")
    whole = F.array(tile(F.pmod(F.xxhash64("group"), F.lit(packs)), F.lit(-1), zero, zero, zero))
    within = F.transform(up_to(F.col("blocks")), lambda j: tile(of, at, F.least(j, block), zero, F.greatest(j, block)))
    upward = F.transform(up_to(F.col("after")), lambda j: tile(of, at, block, one, j))
    downward = F.transform(up_to(F.col("before")), lambda i: tile(of, at - 1, i, one, block))
    none = F.array().cast("array<struct<of:bigint,at:int,i:int,across:int,j:int>>")
    tiles = F.when(F.col("large"), F.concat(within, F.coalesce(upward, none), F.coalesce(downward, none))).otherwise(whole)
    dealt = sets.withColumn("tile", F.explode(tiles)).select("tile.*", "group", "set_key", "text", "step", "block")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        at, i, across, j = (int(rows[c].iloc[0]) for c in ("at", "i", "across", "j"))
        rows = rows.drop_duplicates("set_key").sort_values(["group", "set_key"])
        sets, key = [np.frombuffer(x, np.uint64) for x in rows["text"]], rows["set_key"].to_numpy()
        first = np.ones(len(rows), bool) if at < 0 else ((rows["step"] == at) & (rows["block"] == i)).to_numpy()
        second = first if at < 0 else ((rows["step"] == at + across) & (rows["block"] == j)).to_numpy()
        ends = np.append(np.flatnonzero(np.diff(rows["group"].to_numpy())) + 1, len(rows))
        links, a = [], 0
        for b in ends.tolist():
            links += [(key[a + x], key[a + y]) for x, y in connecting_links(sets[a:b], first[a:b], second[a:b], percent)]
            a = b
        return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")

    return dealt.groupBy("of", "at", "i", "across", "j").applyInPandas(compare, "src bigint, dst bigint")


def drop_similar_texts(docs: DataFrame, percent: int = PERCENT, words: int = SHINGLE) -> DataFrame:
    """``docs`` with one document of each linked group: the one with the smallest id."""
    stays = similar_sets(docs, percent, words).where(
        (F.col("component_id") == F.col("doc_id")) | F.col("component_id").isNull()
    ).select("doc_id").distinct()
    return docs.join(stays, docs["doc_id"].eqNullSafe(stays["doc_id"]), "left_semi")
