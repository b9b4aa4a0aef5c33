"""Session set-up, shared work folders and stored tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

def session(app: str = "thematic", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs expect.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions; the session time zone is UTC so that naive timestamps and dates
    never shift. On a cluster pass no ``master`` and size ``shuffle_partitions``
    to the data (about 128 MB of shuffle per partition).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When a local-mode session (a laptop or a test) names none, a private folder
    is made and registered as the checkpoint folder, so later calls agree. A
    cluster session must name shared storage: a folder on the driver's disk is
    invisible to executors and lost with the driver, so it is refused.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder (HDFS, object store) for this cluster session")
    local = tempfile.mkdtemp(prefix="thematic-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared work folder for one run's tables."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    A lost executor then costs a read, not the work before it, and a table that
    several steps use is computed once. Nothing stays in the session's cache, so
    a later job reads its sources afresh.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exact_names(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` in which column names that differ by case are different."""
    exact = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if exact.conf.isModifiable(name):
            exact.conf.set(name, value)
    exact.conf.set("spark.sql.caseSensitive", "true")
    return exact


def calendar_broadcast(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast; for tables keyed by calendar day.

    Such a table holds at most one row per day of its date range (under 40,000
    rows for a century), whatever the data volume.
    """
    return F.broadcast(df)


def broadcast_if_small(df: DataFrame, label: str, rows: int = 2_000_000) -> DataFrame:
    """``df``, stored, and marked for broadcast if it has at most ``rows`` (narrow) rows.

    With more, the planner chooses a join that shuffles both sides.
    """
    kept = stored(df, label)
    return F.broadcast(kept) if kept.count() <= rows else kept
