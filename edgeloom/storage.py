"""Shared-folder helpers: where iterative jobs keep their rounds, and small path checks.

Iterative jobs cut lineage by writing each round as a Parquet table below the cluster's
checkpoint folder (``spark.checkpoint.dir`` or the folder set with ``setCheckpointDir``).
That folder is on shared storage on a real cluster, so a round survives the loss of any
executor, and a re-started job can pick up the last finished round.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: Rows of its input for which a job gets one more part in every shuffle.
ROWS_PER_PART = 1_000_000
#: Bytes of a file, or of a shuffle, that one task reads where there is more than enough for all cores.
TASK_BYTES = 16 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder on shared storage."
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/edgeloom/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading it back.

    The returned plan starts at the written files, so it carries no lineage.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def small_tasks(*tables: DataFrame) -> Iterator[None]:
    """Keeps tasks small in what is run within it, however many rows ``tables`` have.

    With a fixed number of parts, each part grows with the data, until its sorts and aggregations no
    longer fit in memory and spill. Here their number grows instead. Adaptive execution still merges
    small parts and splits skewed ones. The session's settings are as before afterwards, so a result
    has to be written within.
    """
    conf, rows = tables[0].sparkSession.conf, sum(table.count() for table in tables)
    parts = max(int(conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_PART))
    wanted = {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.files.maxPartitionBytes": f"{TASK_BYTES}b",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{TASK_BYTES}b",
    }
    before = {name: conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            conf.set(name, value)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system Spark itself uses."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(conf).exists(hpath))


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a Parquet folder, or return None when it does not exist yet."""
    if not path_exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def latest_version(spark: SparkSession, table: str) -> int:
    """Number of the newest complete version of a versioned table; 0 when there is none."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    done = jvm.org.apache.hadoop.fs.Path(f"{table}/version=*/_SUCCESS")
    found = done.getFileSystem(conf).globStatus(done)
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in found or []), default=0)


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of a versioned table, or None when there is none."""
    version = latest_version(spark, table)
    return spark.read.parquet(f"{table}/version={version:06d}") if version else None


def publish(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the next version of a versioned table and return it.

    Readers see it once it is complete, so ``df`` may be made from the version before. A version
    that a stopped job left incomplete is written again.
    """
    return write_table(df, f"{table}/version={latest_version(df.sparkSession, table) + 1:06d}")
