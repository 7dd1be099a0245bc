"""Closed walks of short length, as the cycle job counts them.

``W1`` is the distinct edges whose destination has an out-edge (one pruning pass; self-loops
stay). ``Wk`` is the distinct endpoint pairs ``(a, c)`` of ``(a, b)`` in ``W(k-1)`` and
``(b, c)`` in ``W1``, where from ``k - 1 >= 2`` on the closed pairs ``a = b`` are left out
first. ``c(k)`` is the number of accounts ``a`` with ``(a, a)`` in ``Wk``: accounts with a
closed walk of length ``k`` that does not return to its start earlier.

Walk sets are kept as packed rows ``(v, word, bits)``: the starts ``a`` of all walks ending at
``v``, 64 to a word, merged with ``bit_or`` (which also makes them distinct). ``c(k)`` does
not need ``Wk`` itself: ``a`` closes at length ``k`` exactly when some ``(a, b)`` of the
stripped ``W(k-1)`` meets the edge ``b -> a`` of ``W1``, a join on ``(b, word of a)`` that
costs one lookup per edge. So the largest length never builds its walk set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.bits import and_not, bit_of, has_bit, member_ids, word_of
from edgeloom.operators.shaping import prune_sink_edges
from edgeloom.operators.skew import hot_keys, replicate_hot_rows, salt_hot_edges

# Accounts with more walk-set edges than this have them split over SALTS join keys.
HOT_OUT_DEGREE = 1_000_000
SALTS = 32
from edgeloom.storage import new_work_dir, write_table


def _prune(edges: DataFrame, keys: list[str]) -> DataFrame:
    if not keys:
        return prune_sink_edges(edges)
    sources = edges.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("src").alias("_s")).distinct()
    distinct = edges.select(*keys, "src", "dst").distinct()
    cond = distinct["dst"] == sources["_s"]
    for k in keys:
        cond = cond & (distinct[k] == sources[f"_{k}"])
    return distinct.join(sources, cond, "left_semi")


def _walk_rows(w1: DataFrame, keys: list[str]) -> DataFrame:
    return w1.groupBy(*keys, F.col("dst").alias("v"), word_of(F.col("src")).alias("word")).agg(
        F.bit_or(bit_of(F.col("src"))).alias("bits")
    )


def _strip_closed(state: DataFrame, keys: list[str]) -> DataFrame:
    own = F.col("word") == word_of(F.col("v"))
    bits = F.when(own, and_not(F.col("bits"), bit_of(F.col("v")))).otherwise(F.col("bits"))
    return state.select(*keys, "v", "word", bits.alias("bits")).where(F.col("bits") != 0)


def _extend(state: DataFrame, w1: DataFrame, keys: list[str], hot: DataFrame, salts: int) -> DataFrame:
    step = w1.select(*[F.col(k).alias(f"_{k}") for k in keys],
                     F.col("src").alias("_b"), F.col("dst").alias("_c"), F.col("_salt").alias("_ssalt"))
    state = replicate_hot_rows(state, "v", hot, salts)
    cond = (state["v"] == step["_b"]) & (state["_salt"] == step["_ssalt"])
    for k in keys:
        cond = cond & (state[k] == step[f"_{k}"])
    return (
        state.join(step, cond)
        .groupBy(*keys, F.col("_c").alias("v"), "word")
        .agg(F.bit_or("bits").alias("bits"))
    )


def _closing(state: DataFrame, w1: DataFrame, keys: list[str]) -> DataFrame:
    back = w1.select(*[F.col(k).alias(f"_{k}") for k in keys],
                     F.col("src").alias("_b"), F.col("dst").alias("id"))
    cond = (state["v"] == back["_b"]) & (state["word"] == word_of(back["id"]))
    for k in keys:
        cond = cond & (state[k] == back[f"_{k}"])
    return (
        state.join(back, cond)
        .where(has_bit(F.col("bits"), F.col("id")))
        .select(*keys, "id")
        .distinct()
    )


class ClosedWalks:
    """The walk sets of one edge table, materialized round by round in a work folder.

    ``keys`` names columns of ``edges`` that split it into independent graphs (for example
    one per id bound); every join and aggregation carries them, so several graphs are
    handled by one set of jobs.
    """

    def __init__(self, edges: DataFrame, work_dir: str | None = None, keys=(),
                 hot_out_degree: int = HOT_OUT_DEGREE, salts: int = SALTS):
        self.spark = edges.sparkSession
        self.keys = list(keys)
        self.salts = salts
        self.work_dir = work_dir or new_work_dir(self.spark, "walks")
        # Hot sources are found on the input edges: their out-degree there bounds the one
        # left after pruning, and the aggregation combines on the map side.
        self.hot = hot_keys(edges, "src", hot_out_degree)
        self.w1 = write_table(salt_hot_edges(_prune(edges, self.keys), "src", "dst", self.hot, salts),
                              f"{self.work_dir}/w1")
        self._stripped = {1: write_table(_walk_rows(self.w1, self.keys), f"{self.work_dir}/p1")}
        self._full: dict[int, DataFrame] = {1: self._stripped[1]}

    def _ensure(self, k: int) -> None:
        """Build the stripped walk sets up to ``k``; each is written once."""
        for j in range(2, k + 1):
            if j not in self._stripped:
                step = _extend(self._stripped[j - 1], self.w1, self.keys, self.hot, self.salts)
                self._stripped[j] = write_table(_strip_closed(step, self.keys), f"{self.work_dir}/p{j}")

    def _full_set(self, k: int) -> DataFrame:
        if k not in self._full:
            self._ensure(k - 1)
            self._full[k] = write_table(
                _extend(self._stripped[k - 1], self.w1, self.keys, self.hot, self.salts),
                f"{self.work_dir}/w{k}",
            )
        return self._full[k]

    def endpoints(self, k: int) -> DataFrame:
        """``src, dst`` of ``Wk`` (closed pairs included)."""
        return self._full_set(k).select(
            *self.keys,
            F.explode(member_ids(F.col("word"), F.col("bits"))).alias("src"), F.col("v").alias("dst"),
        )

    def closing(self, k: int) -> DataFrame:
        """``id``: the accounts with ``(a, a)`` in ``Wk``."""
        if k < 2:
            raise ValueError("closed walks have length 2 or more")
        self._ensure(k - 1)
        return _closing(self._stripped[k - 1], self.w1, self.keys)

    def vertices(self, max_length: int) -> DataFrame:
        """``length, id`` for every length 2..max_length and account closing at it."""
        parts = [
            self.closing(k).select(*self.keys, F.lit(k).cast("bigint").alias("length"), "id")
            for k in range(2, max_length + 1)
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def counts(self, max_length: int, key_values: DataFrame | None = None) -> DataFrame:
        """``length, num_vertices`` for 2..max_length, zeros included.

        With keys, ``key_values`` lists every key combination that must appear (graphs with
        no edges at all still get their zero rows).
        """
        found = self.vertices(max_length).groupBy(*self.keys, "length").agg(
            F.count(F.lit(1)).cast("bigint").alias("num_vertices")
        )
        lengths = self.spark.range(2, max_length + 1).select(F.col("id").alias("length"))
        if self.keys:
            if key_values is None:
                key_values = self.w1.select(*self.keys).distinct()
            lengths = _grid(key_values, max_length)
        return lengths.join(found, [*self.keys, "length"], "left").select(
            *self.keys, "length",
            F.coalesce("num_vertices", F.lit(0)).cast("bigint").alias("num_vertices"),
        )


def _grid(key_values: DataFrame, max_length: int) -> DataFrame:
    """Every key combination with every length 2..max_length."""
    lengths = F.array(*[F.lit(k).cast("bigint") for k in range(2, max_length + 1)])
    return key_values.select("*", F.explode(lengths).alias("length"))


def walk_endpoints(edges: DataFrame, length: int, work_dir: str | None = None) -> DataFrame:
    """``src, dst`` of the walk set of the given length."""
    return ClosedWalks(edges, work_dir).endpoints(length)


def closed_walk_counts(edges: DataFrame, max_length: int = 4, work_dir: str | None = None) -> DataFrame:
    """``length, num_vertices``: accounts with a closed walk of each length 2..max_length."""
    return ClosedWalks(edges, work_dir).counts(max_length)


def cycle_report_of(counts: DataFrame, max_length: int) -> DataFrame:
    """``cycle_length, total_cycles, max_cycle_size`` from closed-walk counts.

    ``max_cycle_size`` is the largest length with a closing account (0 if none) and
    ``total_cycles`` that length's count integer-divided by ``max_length``: the figure the
    report has always printed, which counts accounts, not cycles.
    """
    closed = counts.where(F.col("num_vertices") > 0)
    top = closed.agg(
        F.max("length").alias("m"), F.max_by("num_vertices", "length").alias("n")
    )
    return top.select(
        F.lit(max_length).cast("bigint").alias("cycle_length"),
        F.coalesce(F.expr(f"n div {int(max_length)}"), F.lit(0)).cast("bigint").alias("total_cycles"),
        F.coalesce("m", F.lit(0)).cast("bigint").alias("max_cycle_size"),
    )


def cycle_report(edges: DataFrame, max_length: int = 4, work_dir: str | None = None) -> DataFrame:
    """The two figures of the cycle job for one edge table."""
    return cycle_report_of(closed_walk_counts(edges, max_length, work_dir), max_length)
