"""Session settings and small helpers shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on: UTC session time (window bounds and days are UTC),
# adaptive execution for runtime re-planning of joins, partition counts and
# skewed shuffles.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "telemetra"
) -> SparkSession:
    """A session for local runs; on a cluster pass the cluster's master."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC; window bounds and days are UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def small_batches(spark: SparkSession) -> None:
    """Hand Python tasks at most 4 MB at a time.

    Spark's own limit is a number of rows, and ten thousand texts can take hundreds of MB:
    once in the JVM and once more in the Python worker, for each task of an executor.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder the cluster configures.

    A cluster names a shared folder in ``spark.checkpoint.dir``. Only when none
    is set (a local test session) does this pick a fresh scratch folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir"
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder shared by all executors; "
                "jobs that cut lineage write there"
            )
        configured = tempfile.mkdtemp(prefix="telemetra-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Later plans start from the files, and each reads only the columns and rows it needs.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to reliable storage so later plans start from it.

    The rows are kept while the checkpoint is written, so the plan runs once
    rather than once for the action and again for the checkpoint files.
    """
    checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out
