"""Loads and merges that are repeated, stopped half-way, or cut into pieces."""

from __future__ import annotations

import pytest
from conftest import edges_df

from edgeloom.operators import degrees, events
from edgeloom.storage import publish, read_current

LINES = "file_name string, line_no bigint, line string"


def test_versions(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    assert read_current(spark, table) is None
    publish(edges_df(spark, [(1, 2)]), table)
    publish(read_current(spark, table).union(edges_df(spark, [(2, 3)])), table)
    assert read_current(spark, table).count() == 2


def test_days_and_hours_are_utc_in_any_zone(spark):
    rows = spark.sql("SELECT timestamp_micros(1772411400000000) AS t").select(
        events.utc_day("t").cast("string").alias("day"), (events.utc_hour("t").cast("double")).alias("hour"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert tuple(rows.first()) == ("2026-03-02", 1772409600.0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_large_ids_keep_their_bucket(spark):
    table = spark.createDataFrame([(9007199254740993, 1, 2)], "id bigint, in_degree bigint, out_degree bigint")
    assert degrees.degree_series(table, 1).first().id_bucket == 9007199254740993
