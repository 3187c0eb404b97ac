"""Session construction and the shared work area.

Jobs that stage intermediate tables, save models or keep feature tables
need a folder every executor can reach. That folder is the cluster's
checkpoint directory (``spark.checkpoint.dir`` or the one set with
``SparkContext.setCheckpointDir``); regforge never picks a machine-local
folder on its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Session settings regforge relies on: UTC calendar, adaptive execution
#: (runtime broadcast of small sides, partition coalescing, skew splits),
#: and Arrow for the few pandas hand-offs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "regforge", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with regforge's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``). Only a local-mode session without
    one gets a fresh temporary folder of its own; on a cluster a missing
    setting is an error, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No checkpoint directory: set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="regforge-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def workspace_root(spark: SparkSession) -> str:
    """Where models and feature tables stay for later applications.

    The setting ``spark.regforge.workspace`` if given, else the folder named
    by ``spark.checkpoint.dir`` itself. (``checkpoint_dir`` is a folder below
    it that Spark makes anew for each application.) Without either, what is
    saved lasts as long as the session.
    """
    conf = spark.sparkContext.getConf()
    path = spark.conf.get("spark.regforge.workspace", None) or conf.get("spark.checkpoint.dir", None)
    return (path or checkpoint_dir(spark)).rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work area for one run."""
    return f"{checkpoint_dir(spark)}/regforge/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back.

    This cuts the lineage of a frame that several later passes reuse (for
    example the deduplicated records that every fitted statistic reads), so
    those passes neither recompute the upstream shuffle nor depend on cached
    blocks that a lost executor would take with it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def only_run(spark: SparkSession, path: str, stale_hours: float = 24) -> Iterator[None]:
    """Hold a lock file while a job runs; a second run raises ``RuntimeError``.

    The file goes when the job ends, also after a failure. One left behind by
    a killed application counts as gone after ``stale_hours``.
    """
    lock = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = lock.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.createNewFile(lock):
        age = time.time() - fs.getFileStatus(lock).getModificationTime() / 1000
        if age < 3600 * stale_hours:
            raise RuntimeError(f"another run holds {path}")
        fs.setTimes(lock, int(time.time() * 1000), -1)
    try:
        yield
    finally:
        fs.delete(lock, False)
