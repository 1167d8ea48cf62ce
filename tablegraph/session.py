"""Session helpers: the shared work folder and UTC time.

Intermediate tables, exports and stream checkpoints go under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
Only a local session with no such setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one only where it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablegraph-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df, label: str):
    """``df`` written once to a new work folder and read from there."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def use_utc(spark: SparkSession) -> None:
    """Day and hour boundaries in this library are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, base: str, name: str):
    """A source table stored as Parquet at ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def cluster_session(app_name: str, checkpoint_dir: str | None = None,
                    advisory_partition_bytes: str = "256m") -> SparkSession:
    """A session configured the way these jobs expect to run on a cluster.

    Adaptive execution re-plans joins from measured sizes (a broadcast only
    happens when a side is measured under the threshold) and splits skewed
    partitions, such as the one holding a hot user; shuffle partitions are
    sized from the data rather than fixed; time is UTC. ``checkpoint_dir``
    must name a folder every executor can reach; when omitted, the cluster's
    own ``spark.checkpoint.dir`` is used.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    checkpoint_root(spark)
    return spark
