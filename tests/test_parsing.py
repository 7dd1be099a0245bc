"""Edge-line and degree-line parsing, including deliberately malformed lines."""

from __future__ import annotations

import gzip
import os

import pytest
from edgeloom.sources import degree_csv

# Made-up delivered lines for the test, dirty on purpose: wrong separators, bad ids,
# padding, comments, a 23-digit number and a redelivered file.
LINES = [
    ("a/f.tsv.gz", 1, "# header"),
    ("a/f.tsv.gz", 2, "1\t2"),
    ("a/f.tsv.gz", 3, "0012\t5\textra"),
    ("a/f.tsv.gz", 4, "1 2"),
    ("a/f.tsv.gz", 5, "  3\t4\r"),
    ("a/f.tsv.gz", 6, ""),
    ("a/f.tsv.gz", 7, "x123\t4"),
    ("a/f.tsv.gz", 8, "12345678901234567890123\t1"),
    ("a/f.tsv.gz", 9, "-7\t9223372036854775807"),
    ("b/g.txt", 1, "5 6"),
    ("b/g.txt", 2, "5|6"),
    ("b/g.txt", 3, "5  6"),
    ("b/g.txt", 4, "1e5 2"),
    ("b/g.txt", 5, "# not a comment here"),
    ("b/g.txt", 6, "7 8 9"),
    ("b/g.txt", 6, "7 8 9"),
    ("c/h.packed", 1, "1\t2 3\t4  5\t6 7"),
    ("c/h.packed", 2, "   "),
    ("c/h.packed", 3, "NaN\t1 2\t3\t"),
]


DEGREE_LINES = [
    ("s/p0.csv", 1, "id,in_edges_(num_followers),out_edges_(num_following)"),
    ("s/p0.csv", 2, "0,1,0"),
    ("s/p0.csv", 3, " 1,2,7.0"),
    ("s/p0.csv", 4, "2,,4"),
    ("s/p0.csv", 5, "3,4050,1\r"),
    ("s/p0.csv", 6, "4,5"),
    ("s/p0.csv", 7, "5,1.5,2"),
    ("s/p0.csv", 8, ""),
    ("s/p1.csv", 1, "id,in_edges_(num_followers),out_edges_(num_following)"),
    ("s/p1.csv", 2, "3,4000,1"),
    ("s/p1.csv", 3, "6,1,1,1"),
]


def test_degree_lines(spark):
    df = spark.createDataFrame(DEGREE_LINES, "file_name string, line_no bigint, line string")
    table = {r.id: (r.in_degree, r.out_degree) for r in degree_csv.degree_table_from_lines(df).collect()}
    assert table == {0: (1, 0), 1: (2, 7), 3: (4000, 1)}
    conflicts = degree_csv.degree_line_conflicts(df).collect()
    assert len(conflicts) == 1
    c = conflicts[0]
    assert (c.id, c.num_lines, c.num_distinct, c.min_in, c.max_in, c.kept_in, c.kept_out) == (3, 2, 2, 4000, 4050, 4000, 1)
