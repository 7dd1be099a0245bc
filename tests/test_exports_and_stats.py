"""GEXF documents, degree statistics and sketches against exact or hand-worked values."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
import pytest
from conftest import edges_df
from test_graph_cases import TOY

from edgeloom.operators import degrees as deg
from edgeloom.operators.gexf import export_gexf, gexf_lines, write_gexf
from edgeloom.operators.ordering import with_positions

SINGLE_EDGE_DOC = [
    '<?xml version="1.0" encoding="UTF-8"?>',
    '<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">',
    '  <graph mode="static" defaultedgetype="directed">',
    "    <nodes>",
    '     <node id="1" label="1" in_edges="0" out_edges="1" />',
    '     <node id="2" label="2" in_edges="1" out_edges="0" />',
    "    </nodes>",
    "    <edges>",
    '      <edge source="1" target="2" />',
    "    </edges>",
    "  </graph>",
    "</gexf>",
]


def test_single_edge_document(spark, scratch_dir):
    lines = gexf_lines(edges_df(spark, [(1, 2)]), work_dir=scratch_dir)
    got = [r.line for r in lines.orderBy("line_no").collect()]
    assert got == SINGLE_EDGE_DOC
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == list(range(1, 13))
    swapped = [r.line for r in gexf_lines(edges_df(spark, [(1, 2)]), swap_degrees=True).orderBy("line_no").collect()]
    assert swapped[4] == '     <node id="1" label="1" in_edges="1" out_edges="0" />'


def test_document_order_and_xml(spark, scratch_dir):
    edges = [(2, 10), (10, 9), (9, 2), (2, 10), (9, 9)]
    lines = gexf_lines(edges_df(spark, edges), work_dir=f"{scratch_dir}/w")
    path = f"{scratch_dir}/doc"
    write_gexf(lines, path)
    text = "\n".join(r.value for r in spark.read.text(path).collect())
    root = ET.fromstring(text)
    ns = {"g": "http://www.gexf.net/1.2draft"}
    nodes = [n.get("id") for n in root.findall(".//g:node", ns)]
    assert nodes == ["10", "2", "9"]
    pairs = [(e.get("source"), e.get("target")) for e in root.findall(".//g:edge", ns)]
    assert pairs == [("2", "10"), ("2", "10"), ("9", "2"), ("9", "9"), ("10", "9")]
    node9 = root.find(".//g:node[@id='9']", ns)
    assert (node9.get("in_edges"), node9.get("out_edges")) == ("2", "2")
    edge_only = [r.line for r in gexf_lines(edges_df(spark, []), with_nodes=False).orderBy("line_no").collect()]
    assert edge_only == SINGLE_EDGE_DOC[:4] + SINGLE_EDGE_DOC[6:8] + SINGLE_EDGE_DOC[9:]


def test_positions_are_dense(spark, scratch_dir):
    df = spark.range(0, 5000).selectExpr("id", "(id * 7919) % 5000 AS k")
    got = with_positions(df, ["k"], work_dir=scratch_dir).collect()
    assert sorted((r.k, r.position) for r in got) == [(i, i) for i in range(5000)]


def test_degree_table_and_summary_match_pandas(spark):
    table = deg.degree_table(edges_df(spark, TOY))
    rows = {r.id: (r.in_degree, r.out_degree) for r in table.collect()}
    assert rows == {0: (0, 2), 1: (2, 2), 2: (2, 2), 3: (2, 0), 4: (1, 1), 5: (1, 1), 6: (1, 2), 7: (1, 0)}
    pdf = pd.DataFrame([(k, *v) for k, v in rows.items()], columns=["id", "in_degree", "out_degree"])
    desc = pdf.describe()
    summary = {r.metric: r for r in deg.degree_summary(table).collect()}
    for col in ["id", "in_degree", "out_degree"]:
        s = summary[col]
        assert s["count"] == 8
        for ours, theirs in [("mean", "mean"), ("std", "std"), ("min", "min"), ("p25", "25%"),
                             ("p50", "50%"), ("p75", "75%"), ("max", "max")]:
            assert getattr(s, ours) == pytest.approx(desc.loc[theirs, col])
    totals = deg.degree_totals(table).collect()[0]
    assert (totals.num_accounts, totals.max_id, totals.sum_in, totals.sum_out) == (8, 7, 10, 10)


def test_histogram_bins(spark):
    table = deg.degree_table(edges_df(spark, TOY))
    hist = {(r.metric, r.bin): r.n for r in deg.degree_histogram(table, ["in_degree", "out_degree"], 10, "h").collect()}
    assert len(hist) == 20
    assert [hist[("in_degree", b)] for b in (0, 5, 9)] == [1, 4, 3]
    assert [hist[("out_degree", b)] for b in (0, 5, 9)] == [2, 2, 4]
    assert sum(hist.values()) == 16
    series = {r.id_bucket: r for r in deg.degree_series(table, 4).collect()}
    assert series[0].in_degree == 6 and series[4].out_degree == 4 and series[4].num_accounts == 4


def test_gexf_sorts_edges_without_their_text(spark, scratch_dir):
    lines = gexf_lines(edges_df(spark, [(2, 1), (10, 3), (2, 1)]), with_nodes=False, work_dir=scratch_dir)
    text = [r.line for r in lines.orderBy("line_no").collect()]
    assert text[6:9] == ['      <edge source="2" target="1" />'] * 2 + ['      <edge source="10" target="3" />']
    assert spark.read.parquet(f"{scratch_dir}/tagged").where("section = 3 AND line IS NOT NULL").isEmpty()
    export_gexf(edges_df(spark, [(2, 1), (10, 3), (2, 1)]), f"{scratch_dir}/gexf", with_nodes=False, work_dir=scratch_dir)
    assert [r.value for r in spark.read.text(f"{scratch_dir}/gexf").collect()] == text
