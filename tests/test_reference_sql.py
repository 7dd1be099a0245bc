"""Jobs over the stored tables against their reference SQL, run in DuckDB."""

from __future__ import annotations

import math

import duckdb
import pytest

from edgeloom.plans import  graph_jobs

TABLES = ["follows", "edge_lines", "follow_events", "degree_dump"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_root}/sf0.001/{t}.parquet'")
    return con


def test_odd_tables_keep_laws(spark, data_root):
    root = f"{data_root}/odd"
    totals = graph_jobs.graph_totals(spark, root).collect()[0]
    assert totals.num_rows == totals.num_edges + totals.num_null_dst
    table = graph_jobs.graph_stats_job(spark, root)
    sums = table.groupBy().sum("in_degree", "out_degree").collect()[0]
    assert sums[0] == sums[1] == totals.num_edges
    assert not math.isnan(float(sums[0]))
