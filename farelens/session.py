"""Session helpers: building a session, pinning UTC, and finding shared scratch space.

Every job in the library computes calendar buckets in UTC, so the session time zone
is pinned before a plan is built. Jobs that must cut lineage or write intermediate
tables use a folder under the cluster's ``spark.checkpoint.dir``; a folder is only
created locally when that setting is absent (a laptop or a test run).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "farelens", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> SparkSession:
    """Make calendar functions (date_trunc, to_date, hour, ...) work in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def runs_on_one_machine(master: str) -> bool:
    """Whether a Spark master, such as ``local[8]``, runs all tasks in the driver's process."""
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent in a local run, a private folder is created once and
    registered as the checkpoint directory, so later calls agree on it. On a cluster other
    machines could not read such a folder, so the setting is required there.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not runs_on_one_machine(sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        root = tempfile.mkdtemp(prefix="farelens-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/farelens/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written under the cluster's checkpoint folder and read back: computed once, and
    still there when the executors that made it are gone."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a path Spark wrote. Any other
    scheme names a store that they cannot reach, and is refused."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    elif "://" in path:
        raise ValueError(f"{path} is not on a mounted file system")
    return os.path.abspath(path) if not path.startswith("/") else path


def parquet_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a readable Parquet table (a missing or empty folder does not)."""
    from pyspark.errors import AnalysisException
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
