"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for the jobs in this library. Adaptive execution re-plans
# joins from runtime sizes (small aggregates become broadcasts after their size is
# measured) and splits skewed join partitions, which the hot businesses and power
# reviewers of the review data need.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "starmart",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and working tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session with neither set uses its warehouse folder; on a cluster
    that case is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
        root = spark.conf.get("spark.sql.warehouse.dir")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed now and written to the shared working folder; later jobs read it there.

    A table rather than a checkpoint, because it has a true size. The size of a
    checkpoint is estimated from the joins before it; in an iterative job the
    estimates multiply until they alone fill the driver's memory.
    """
    path = work_path(df.sparkSession, "saved", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the shared checkpoint root."""
    return "/".join([checkpoint_root(spark), "starmart", *parts])


def stable_name(*values: str) -> str:
    """Short stable tag for a set of inputs, used to name working folders."""
    return hashlib.sha1("|".join(values).encode("utf-8")).hexdigest()[:12]
