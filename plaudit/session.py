"""Spark session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (newest version per review) grows with the number of
    # reviews; RocksDB keeps it off the JVM heap and checkpoints changes only.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "plaudit",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables, stream checkpoints or warehouse
    tables of their own put them below this folder, so that every executor
    can reach them and they survive the loss of any one machine.  A
    local session without a checkpoint folder gets one below its warehouse
    folder (``spark.sql.warehouse.dir``); on a cluster that is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_plaudit_checkpoints")
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def text_partitions(spark: SparkSession) -> int:
    """Partitions for CPU-heavy per-review text work.

    An explicit count (``spark.sql.shuffle.partitions``, at least the default
    parallelism) keeps adaptive execution from merging a few megabytes of
    text into one task: regex cleaning, tokenising and scoring cost CPU in
    proportion to rows, not shuffle bytes.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` in the shared checkpoint folder.

    The rows are kept (memory, spilling to disk) while the checkpoint is
    written, so the plan runs once rather than once for the count and again
    for the files; the copy is released when the files are complete.  The
    checkpoint job is planned without adaptive execution, because only a
    statically planned input tells the checkpoint its hash partitioning; the
    result then keeps that partitioning, so later aggregates and joins on the
    same key need no shuffle, and it no longer depends on its lineage.
    """
    spark = df.sparkSession
    shared_dir(spark)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        kept = df.select("*").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return kept.checkpoint(eager=True)
        finally:
            kept.unpersist()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
