"""Reading per-account degree CSV exports (``id,in,out`` with a fixed header).

An export is held either as raw lines (``file_name, line_no, line``) or as CSV files on disk.
Lines lose surrounding white space; empty and header lines are skipped; the rest must split at
commas into exactly three integral fields (``7.0`` reads as 7). Other lines are dropped. When
an id has several lines (files of one export overlap), the line in the greatest file name, then
the greatest line number, wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions.ids import parse_integral, strip_ws

# The header line of a degree export, exactly as written by the statistics job.
DEGREE_CSV_HEADER = "id,in_edges_(num_followers),out_edges_(num_following)"


def valid_degree_lines(lines: DataFrame) -> DataFrame:
    """Every parseable data line: ``file_name, line_no, id, in_degree, out_degree``."""
    text = strip_ws(F.col("line"))
    fields = F.split(text, ",")
    parsed = lines.select(
        "file_name",
        "line_no",
        text.alias("_text"),
        F.size(fields).alias("_n"),
        parse_integral(F.get(fields, 0)).alias("id"),
        parse_integral(F.get(fields, 1)).alias("in_degree"),
        parse_integral(F.get(fields, 2)).alias("out_degree"),
    )
    return parsed.where(
        (F.col("_text") != "")
        & (F.col("_text") != DEGREE_CSV_HEADER)
        & (F.col("_n") == 3)
        & F.col("id").isNotNull()
        & F.col("in_degree").isNotNull()
        & F.col("out_degree").isNotNull()
    ).select("file_name", "line_no", "id", "in_degree", "out_degree")


def _latest(valid: DataFrame) -> DataFrame:
    return valid.groupBy("id").agg(
        F.max(F.struct("file_name", "line_no", "in_degree", "out_degree")).alias("_w")
    )


def degree_table_from_lines(lines: DataFrame) -> DataFrame:
    """One clean row per id: ``id, in_degree, out_degree``."""
    return _latest(valid_degree_lines(lines)).select(
        "id", F.col("_w.in_degree").alias("in_degree"), F.col("_w.out_degree").alias("out_degree")
    )


def degree_line_conflicts(lines: DataFrame) -> DataFrame:
    """Ids with two or more valid lines, with the spread of their values and the kept line."""
    valid = valid_degree_lines(lines)
    return (
        valid.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("num_lines"),
            F.count_distinct("in_degree", "out_degree").alias("num_distinct"),
            F.min("in_degree").alias("min_in"),
            F.max("in_degree").alias("max_in"),
            F.min("out_degree").alias("min_out"),
            F.max("out_degree").alias("max_out"),
            F.max(F.struct("file_name", "line_no", "in_degree", "out_degree")).alias("_w"),
        )
        .where(F.col("num_lines") >= 2)
        .select(
            "id",
            F.col("num_lines").cast("bigint"),
            F.col("num_distinct").cast("bigint"),
            "min_in", "max_in", "min_out", "max_out",
            F.col("_w.in_degree").alias("kept_in"),
            F.col("_w.out_degree").alias("kept_out"),
        )
    )


def read_degree_table(spark: SparkSession, path: str) -> DataFrame:
    """Load degree CSV files written by the statistics job (any Hadoop path or glob)."""
    lines = spark.read.text(path).select(
        F.input_file_name().alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )
    return degree_table_from_lines(lines)
