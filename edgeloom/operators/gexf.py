"""GEXF 1.2 documents of an edge table, built as an ordered table of lines.

Every node and edge line is formatted by Spark where its data lives, edge lines only once they have
their place, so that ids are sorted and not text. The document order is a
sort key ``(section, key...)`` and line numbers come from distributed positions, so neither
the graph nor the document passes through the driver. Written with ``orderBy`` the part files
concatenate, in name order, into the document.

Node lines list each account once with its follower and following counts, in text order of
the decimal id (``10`` before ``2``). Edge lines keep repeats and run in numeric order of
source, then target. Ids and counts are decimal numbers, so nothing needs XML escaping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.degrees import degree_table
from edgeloom.operators.ordering import with_positions
from edgeloom.storage import new_work_dir

# The fixed lines of a directed static GEXF 1.2 document, with their indentation.
GEXF_HEAD = [
    '<?xml version="1.0" encoding="UTF-8"?>',
    '<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">',
    '  <graph mode="static" defaultedgetype="directed">',
    "    <nodes>",
]
GEXF_MIDDLE = ["    </nodes>", "    <edges>"]
GEXF_TAIL = ["    </edges>", "  </graph>", "</gexf>"]

NODE_LINE = '     <node id="%d" label="%d" in_edges="%d" out_edges="%d" />'
EDGE_LINE = '      <edge source="%d" target="%d" />'

_KEYS = "section int, k_text string, k1 bigint, k2 bigint, line string"


def _placed(edges: DataFrame, with_nodes: bool, swap_degrees: bool, work_dir: str | None) -> DataFrame:
    """``line_no, k1, k2, line`` of the document; edge lines have no text yet."""
    spark = edges.sparkSession
    fixed = (
        [(0, "", i, 0, t) for i, t in enumerate(GEXF_HEAD)]
        + [(2, "", i, 0, t) for i, t in enumerate(GEXF_MIDDLE)]
        + [(4, "", i, 0, t) for i, t in enumerate(GEXF_TAIL)]
    )
    parts = spark.createDataFrame(fixed, _KEYS)
    if with_nodes:
        deg = degree_table(edges)
        i_col, o_col = ("out_degree", "in_degree") if swap_degrees else ("in_degree", "out_degree")
        nodes = deg.select(
            F.lit(1).alias("section"),
            F.col("id").cast("string").alias("k_text"),
            F.lit(0).cast("bigint").alias("k1"),
            F.lit(0).cast("bigint").alias("k2"),
            F.format_string(NODE_LINE, "id", "id", i_col, o_col).alias("line"),
        )
        parts = parts.unionByName(nodes)
    edge_rows = edges.select(
        F.lit(3).alias("section"),
        F.lit("").alias("k_text"),
        F.col("src").alias("k1"),
        F.col("dst").alias("k2"),
        F.lit(None).cast("string").alias("line"),
    )
    parts = parts.unionByName(edge_rows)
    order = [F.col("section"), F.col("k_text"), F.col("k1"), F.col("k2")]
    placed = with_positions(parts, order, work_dir=work_dir or new_work_dir(spark, "gexf"))
    return placed.select((F.col("position") + 1).alias("line_no"), "k1", "k2", "line")


def _with_text(placed: DataFrame) -> DataFrame:
    return placed.select("line_no", F.coalesce("line", F.format_string(EDGE_LINE, "k1", "k2")).alias("line"))


def gexf_lines(edges: DataFrame, with_nodes: bool = True, swap_degrees: bool = False,
               work_dir: str | None = None) -> DataFrame:
    """``line_no, line`` of the document for ``edges`` (``src, dst``, repeats kept).

    ``swap_degrees`` writes the follower count as ``out_edges`` and the following count as
    ``in_edges``, for viewers set up for older exports that had them the other way round.
    """
    return _with_text(_placed(edges, with_nodes, swap_degrees, work_dir))


def export_gexf(edges: DataFrame, path: str, with_nodes: bool = True, swap_degrees: bool = False,
                work_dir: str | None = None) -> DataFrame:
    """Write the document as text in line order, and return it as :func:`gexf_lines` does."""
    placed = _placed(edges, with_nodes, swap_degrees, work_dir)
    _with_text(placed.orderBy("line_no")).select("line").write.mode("overwrite").text(path)
    return _with_text(placed)


def write_gexf(lines: DataFrame, path: str) -> None:
    """Write document lines as text in line order."""
    lines.orderBy("line_no").select("line").write.mode("overwrite").text(path)
