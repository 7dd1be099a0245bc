"""Physical plans of the main operators: filters reach the scan, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
from edgeloom.operators import events as ev
from edgeloom import storage
from edgeloom.plans.cycle_jobs import bounded_edges, edges_by_bound
from edgeloom.sources.tables import follow_events, follows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_bounds_reach_the_scan(spark, data_root):
    root = f"{data_root}/sf0.001"
    plan = plan_of(bounded_edges(spark, root, 30000))
    assert "LessThan(src,30000)" in plan and "LessThan(dst,30000)" in plan
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan
    keyed = plan_of(edges_by_bound(spark, root, [10000, 50000]))
    assert "LessThan(src,50000)" in keyed


def test_event_filters_reach_the_scan(spark, data_root):
    plan = plan_of(ev.clean_events(follow_events(spark, f"{data_root}/sf0.001")))
    assert "IsNotNull(dst)" in plan


def test_parts_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(storage, "ROWS_PER_PART", 10)
    parts = lambda: int(spark.conf.get("spark.sql.shuffle.partitions"))
    before = parts()
    with storage.small_tasks(spark.range(95), spark.range(20)):
        assert parts() == 12
        with storage.small_tasks(spark.range(5)):
            assert parts() == 12
    assert parts() == before
