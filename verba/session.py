"""Session settings and the shared working folder.

Jobs that save models, write intermediate tables or keep streaming
progress need a folder every executor can reach. On a cluster that is the
folder named by ``spark.checkpoint.dir``; this module reads it from the
session and only creates a local folder when none is configured, which is
the case for local runs and tests.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORK_DIR = "spark.verba.workDir"
# Up to this many rows in a task are left as they are stored.
ROWS_PER_TASK = 100_000

# Settings for a local session; a cluster brings its own.
LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "8",
}


def local_session(master: str = "local[8]", app_name: str = "verba", **settings: str) -> SparkSession:
    """Create or get a local session with the settings the library expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**LOCAL_SETTINGS, **settings}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints, saved models and written tables.

    Uses the session's checkpoint folder. Only a local session without one
    gets a fresh local folder; a cluster session without one is an error,
    since executors could not share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="verba-"))
    else:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the folder for saved models, reports, tables and streaming progress.

    That is `spark.verba.workDir` exactly as given, or else the folder
    `verba` below the one that `spark.checkpoint.dir` names, so that a later
    session finds what an earlier one saved. (The session's own checkpoint
    folder has a new random name each time.) A local session with neither
    setting keeps its work for as long as it lives.
    """
    conf = spark.sparkContext.getConf()
    folder = conf.get(WORK_DIR, None)
    if not folder and conf.get("spark.checkpoint.dir", None):
        folder = os.path.join(conf.get("spark.checkpoint.dir"), "verba")
    return os.path.join(folder or shared_dir(spark), *parts)


def tables_key(tables_dir: str) -> str:
    """A short name for a folder of input tables: a new data set needs a folder of its own."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame reliably in the shared checkpoint folder.

    Used where a plan is reused many times (model tuning, streaming state)
    so that a lost executor recomputes from the checkpoint, not from scratch.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(rows: DataFrame) -> DataFrame:
    """The same rows, dealt evenly over all cores if few tasks would hold most of them.

    A table of millions of narrow rows can be a single block of one file, which
    one task reads, and all that follows without a shuffle stays in that task.
    Such a table is copied once to the shared folder, as a file for each core.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    held = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    if max(held, default=0) <= max(ROWS_PER_TASK, 1.5 * sum(held) / cores):
        return rows
    path = os.path.join(shared_dir(spark), f"spread-{uuid.uuid4().hex}")
    rows.repartition(cores).write.parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the input tables stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))
