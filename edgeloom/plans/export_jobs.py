"""The GEXF export job and the edge-only export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.operators.gexf import export_gexf
from edgeloom.operators.shaping import edges_of, ids_at_most
from edgeloom.sources.tables import follows
from edgeloom.storage import new_work_dir

EXPORT_BOUND = 10_000

_FIXED_LINES_SQL = """
SELECT 0 AS sec, '' AS kt, 0 AS k1, 0 AS k2, '<?xml version="1.0" encoding="UTF-8"?>' AS line
UNION ALL SELECT 0, '', 1, 0, '<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">'
UNION ALL SELECT 0, '', 2, 0, '  <graph mode="static" defaultedgetype="directed">'
UNION ALL SELECT 0, '', 3, 0, '    <nodes>'
UNION ALL SELECT 2, '', 0, 0, '    </nodes>'
UNION ALL SELECT 2, '', 1, 0, '    <edges>'
UNION ALL SELECT 4, '', 0, 0, '    </edges>'
UNION ALL SELECT 4, '', 1, 0, '  </graph>'
UNION ALL SELECT 4, '', 2, 0, '</gexf>'
"""

# Reference SQL (DuckDB) for the two documents, one row per numbered line.
GEXF_EDGES_ONLY_SQL = f"""
WITH e AS (SELECT src, dst FROM follows WHERE dst IS NOT NULL),
lines AS ({_FIXED_LINES_SQL}
  UNION ALL SELECT 3, '', src, dst, '      <edge source="' || src || '" target="' || dst || '" />' FROM e)
SELECT CAST(row_number() OVER (ORDER BY sec, kt, k1, k2) AS BIGINT) AS line_no, line FROM lines
"""

GEXF_EXPORT_SQL = f"""
WITH e AS (SELECT src, dst FROM follows WHERE dst IS NOT NULL AND src <= 10000 AND dst <= 10000),
d AS (SELECT id, sum(i) AS i, sum(o) AS o FROM
      (SELECT dst AS id, 1 AS i, 0 AS o FROM e UNION ALL SELECT src, 0, 1 FROM e) GROUP BY id),
lines AS ({_FIXED_LINES_SQL}
  UNION ALL SELECT 1, CAST(id AS VARCHAR), 0, 0,
    '     <node id="' || id || '" label="' || id || '" in_edges="' || i || '" out_edges="' || o || '" />' FROM d
  UNION ALL SELECT 3, '', src, dst, '      <edge source="' || src || '" target="' || dst || '" />' FROM e)
SELECT CAST(row_number() OVER (ORDER BY sec, kt, k1, k2) AS BIGINT) AS line_no, line FROM lines
"""


def gexf_export_job(spark: SparkSession, root: str, out_dir: str | None = None,
                    swap_degrees: bool = False) -> DataFrame:
    """The document for the follows among ids up to 10000, written to ``out_dir/gexf``."""
    out_dir = out_dir or new_work_dir(spark, "gexf-export")
    edges = ids_at_most(edges_of(follows(spark, root)), EXPORT_BOUND)
    return export_gexf(edges, f"{out_dir}/gexf", swap_degrees=swap_degrees, work_dir=f"{out_dir}/work")


def gexf_edges_only(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The document of all follows with an empty node block, written to ``out_dir/gexf``."""
    out_dir = out_dir or new_work_dir(spark, "gexf-edges")
    return export_gexf(edges_of(follows(spark, root)), f"{out_dir}/gexf", with_nodes=False, work_dir=f"{out_dir}/work")
