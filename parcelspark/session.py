"""Session helpers: a tuned local session for tests and a shared work folder.

Jobs that write tables, models or streaming checkpoints need a folder that every
executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the running session, never changed.
Only when the setting is absent (a local session, as in tests) is a fresh local
folder made.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int = 8, app_name: str = "parcelspark") -> SparkSession:
    """Build (or reuse) a local session sized for small inputs."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


# Runtime key remembering the local folder made when no checkpoint folder is
# configured; ``spark.checkpoint.dir`` itself is fixed when the context starts.
LOCAL_DIR_KEY = "parcelspark.local.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide checkpoint folder, making a local one only if unset.

    ``spark.checkpoint.dir`` is read from the session.  Without it (a local
    session, as in tests) a temporary folder is made once per session and also
    becomes the context's checkpoint folder.
    """
    current = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.conf.get(LOCAL_DIR_KEY, None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="parcelspark-")
        spark.conf.set(LOCAL_DIR_KEY, current)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Folders of the tables that kept() has written in this run.
_KEPT_PATHS: set[str] = set()


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    What follows reads the table instead of computing ``df`` again, and a lost executor costs
    no more than reading it once more.  The shuffle files of the write are of no use
    afterwards, so Spark is asked to remove them as soon as it ends.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    _KEPT_PATHS.add(path)
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY, None)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_KEY)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, before)
    table = spark.read.schema(df.schema).parquet(path)
    table._kept_path = path
    return table


def discard(table: DataFrame) -> None:
    """Remove a table that ``kept`` returned in this run, once nothing reads it any more."""
    path = getattr(table, "_kept_path", None)
    if path not in _KEPT_PATHS:
        raise ValueError("only tables made by kept() in this run can be discarded")
    _KEPT_PATHS.remove(path)
    context = table.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
