"""Connected components of the follower graph, with direction ignored or respected.

With direction ignored, the large-star / small-star alternation (Kiveris et al., "Connected Components in MapReduce
and Beyond", SoCC 2014) rewires the edge list towards each component's smallest id:

* large-star: every neighbour ``v > u`` of ``u`` is linked to the smallest id in ``u``'s
  closed neighbourhood;
* small-star: ``u`` and its neighbours ``v <= u`` are linked to the smallest of them.

Both steps are a ``min`` aggregation per vertex and a join back to the edges; they finish in
a logarithmic number of rounds, unlike label propagation, whose rounds grow with the
diameter. The minima are written before they are joined, so adaptive execution sees two plain
shuffles and can split the partition of a vertex that holds most of the links. Each round is
written to the work folder, and the loop ends when only stars are left: every vertex then points
at its component's smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from edgeloom.operators.shaping import simple_edges
from edgeloom.storage import new_work_dir, small_tasks, write_table


def _down(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct links ``a, b`` with ``b < a``, without self-links."""
    a, b = F.col(a), F.col(b)
    return pairs.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def _large_star(links: DataFrame, path: str) -> DataFrame:
    up = links.select(F.col("b").alias("u"), F.col("a").alias("v"))
    both = up.unionByName(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    low = write_table(both.groupBy("u").agg(F.min("v").alias("m")), f"{path}-low")
    return _down(up.join(low, "u").select("v", F.least("u", "m").alias("m")), "v", "m")


def _small_star(links: DataFrame, path: str) -> DataFrame:
    low = write_table(links.groupBy("a").agg(F.min("b").alias("m")), f"{path}-low")
    return _down(links.join(low, "a").select("b", "m").unionByName(low.select(F.col("a").alias("b"), "m")), "b", "m")


def _are_stars(links: DataFrame) -> bool:
    """Whether every vertex has one parent only, and every parent none but itself."""
    parents = links.select(F.col("a").alias("id"), "b").unionByName(links.select(F.col("b").alias("id"), "b"))
    return parents.groupBy("id").agg(F.min("b").alias("low"), F.max("b").alias("high")).where("low != high").isEmpty()


def connected_components(edges: DataFrame, work_dir: str | None = None) -> DataFrame:
    """``id, component``: each account on an edge with the smallest id of its component."""
    work_dir = work_dir or new_work_dir(edges.sparkSession, "components")
    with small_tasks(edges):
        return write_table(_grouped(edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()), work_dir), f"{work_dir}/groups")


def _grouped(edges: DataFrame, work_dir: str) -> DataFrame:
    links = write_table(_down(edges, "src", "dst"), f"{work_dir}/links-0")
    k = 0
    while not _are_stars(links):
        k += 1
        large = write_table(_large_star(links, f"{work_dir}/large-{k}"), f"{work_dir}/large-{k}")
        links = write_table(_small_star(large, f"{work_dir}/links-{k}"), f"{work_dir}/links-{k}")
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    linked = links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
    alone = edges.where(F.col("src") == F.col("dst")).select(F.col("src").alias("id")).distinct().join(
        linked, "id", "left_anti"
    )
    return linked.unionByName(alone.select("id", F.col("id").alias("component")))


def _on_cycles(links: DataFrame, path: str) -> DataFrame:
    """``links`` without those that lead to an account without follows, or from one without followers."""
    n, k = links.count(), 0
    while n:
        k += 1
        sources, targets = links.select(F.col("src").alias("dst")).distinct(), links.select(F.col("dst").alias("src")).distinct()
        links = write_table(links.join(sources, "dst", "left_semi").join(targets, "src", "left_semi").select("src", "dst"), f"{path}-{k}")
        before, n = n, links.count()
        if n > 0.9 * before:  # the searches deal with the rest
            break
    return links


def _smallest_reaching(links: DataFrame, path: str) -> DataFrame:
    """``id, low``: the smallest id from which each account of ``links`` can be reached, its own included."""
    ids = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    state, k = write_table(ids.select("id", F.col("id").alias("low"), F.lit(True).alias("fell")), f"{path}-0"), 0
    while True:
        k += 1
        told = links.join(state.where("fell").select(F.col("id").alias("src"), "low"), "src")
        least = told.groupBy(F.col("dst").alias("id")).agg(F.min("low").alias("told"))
        fell, lower = Observation(), F.coalesce(F.col("told") < F.col("low"), F.lit(False))
        state = write_table(
            state.join(least, "id", "left").select("id", F.least("low", "told").alias("low"), lower.alias("fell"))
            .observe(fell, F.count_if("fell").alias("n")),
            f"{path}-{k}",
        )
        if not fell.get["n"]:
            return state.select("id", "low")


def _leading_to_roots(links: DataFrame, roots: DataFrame, path: str) -> DataFrame:
    """``id``: the roots, and every account that reaches one of them along ``links``."""
    reached, k = write_table(roots.select("id", F.lit(True).alias("new")), f"{path}-0"), 0
    while True:
        k += 1
        step = links.join(reached.where("new").select(F.col("id").alias("dst")), "dst", "left_semi").select(F.col("src").alias("id"))
        both = reached.select("id", F.lit(False).alias("new")).union(step.select("id", F.lit(True)))
        more = Observation()
        reached = write_table(
            both.groupBy("id").agg(F.bool_and("new").alias("new")).observe(more, F.count_if("new").alias("n")), f"{path}-{k}"
        )
        if not more.get["n"]:
            return reached.select("id")


def strong_components(edges: DataFrame, work_dir: str | None = None) -> DataFrame:
    """``id, component``: each account with the smallest id of those that it reaches and that reach it.

    Accounts that lie on no loop are trimmed first. Then every account learns the smallest id that
    reaches it; those that reach that id in turn, within the accounts that share it, are its
    component. These are done, and the rest starts anew, without links between accounts of different
    smallest ids, as none joins a component. The state is one row per account.
    """
    work = work_dir or new_work_dir(edges.sparkSession, "strong-components")
    links = write_table(simple_edges(edges.where(F.col("dst").isNotNull())), f"{work}/links")
    accounts = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    found, k = None, 0
    while True:
        k += 1
        links = _on_cycles(links, f"{work}/{k}-trimmed")
        if links.isEmpty():
            break
        low = _smallest_reaching(links, f"{work}/{k}-low")
        of = lambda end: low.select(F.col("id").alias(end), F.col("low").alias(f"low_{end}"))
        alike = links.join(of("src"), "src").join(of("dst"), "dst").where("low_src = low_dst").select("src", "dst")
        alike = write_table(alike, f"{work}/{k}-alike")
        done = _leading_to_roots(alike, low.where("id = low"), f"{work}/{k}-done").join(low, "id")
        done = write_table(done, f"{work}/{k}-components")
        found = done if found is None else found.union(done)
        end = lambda name: done.select(F.col("id").alias(name))
        links = write_table(alike.join(end("src"), "src", "left_anti").join(end("dst"), "dst", "left_anti").select("src", "dst"), f"{work}/{k}-left")
    if found is None:
        return accounts.select("id", F.col("id").alias("component"))
    return accounts.join(found, "id", "left").select("id", F.coalesce("low", "id").alias("component"))
