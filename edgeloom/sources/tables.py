"""Readers for the stored tables of a deployment: one Parquet table per name below a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FOLLOWS = "follows"
EDGE_LINES = "edge_lines"
FOLLOW_EVENTS = "follow_events"
DEGREE_DUMP = "degree_dump"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def follows(spark: SparkSession, root: str) -> DataFrame:
    """The follower graph snapshot: ``src`` follows ``dst`` (``dst`` may be null)."""
    return read_table(spark, root, FOLLOWS)


def edge_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of delivered edge-list files: ``file_name``, ``line_no``, ``line``."""
    return read_table(spark, root, EDGE_LINES)


def follow_events(spark: SparkSession, root: str) -> DataFrame:
    """Follow and unfollow actions in arrival order."""
    return read_table(spark, root, FOLLOW_EVENTS)


def degree_dump(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of the older per-account degree CSV export."""
    return read_table(spark, root, DEGREE_DUMP)
