"""Spark session settings and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage, so
the library never invents one there; only a local session (tests, a laptop)
gets a fresh temporary folder when the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings a job of this library expects: adaptive execution re-plans joins
# from measured sizes (broadcast when the runtime size is small, skew splitting
# when one key holds a large share of the rows), and timestamps are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "shelfkit",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) so checkpoints and work tables survive executor loss")
    local = tempfile.mkdtemp(prefix="shelfkit-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh (not yet created) folder under the shared checkpoint folder for
    one run's tables; the writers create it."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/shelfkit-work/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used before a DataFrame that reads a table is appended to that same table,
    and before a count that must agree with what is written.  The checkpoint
    lives in shared storage, so it survives the loss of an executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Workspace:
    """Intermediate tables of one job, in one folder of the shared work folder.

    ``save`` writes a table and reads it back, which cuts lineage and survives
    the loss of an executor.  ``keep`` computes the job's result and holds it as a
    checkpoint outside the folder.  Leaving the ``with`` block removes the
    folder, so only the result stays.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = work_dir(spark, label)
        self._tables = 0

    def __enter__(self) -> Workspace:
        return self

    def save(self, df: DataFrame) -> DataFrame:
        self._tables += 1
        path = f"{self.folder}/{self._tables:03d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep(self, df: DataFrame) -> DataFrame:
        return materialize(df)

    def __exit__(self, *exc) -> None:
        remove_folder(self.spark, self.folder)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job made, in whatever store holds it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark a narrow, already written table for broadcast if it has at most
    ``max_rows`` rows; otherwise have the join shuffle both sides, whatever size
    Spark estimates."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df.hint("merge")
