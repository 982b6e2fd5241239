"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Session settings every job assumes.  Week and day boundaries are computed from epoch
#: micros and do not depend on the session time zone, but CSV text and ``show()`` do.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast a join side only after adaptive execution has measured it, never on a planning estimate.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "growthlens", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.  ``master`` is for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables: ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach.  Only a local-mode
    session without it gets a fresh folder of its own (and it is registered as the
    checkpoint folder, so ``DataFrame.checkpoint()`` works too).
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="growthlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def kept(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there: computed once, whatever executor is lost."""
    context = df.sparkSession.sparkContext
    folder = shared_dir(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint()


def kept_in_loop(df: DataFrame) -> DataFrame:
    """Like ``kept``, for loops that join what earlier passes left.

    A checkpoint keeps the size that Spark estimated for its plan.  Joins multiply estimates, so over the
    passes they would become numbers of many megabytes in Spark's driver.  Here the size is that of the files.
    """
    path = new_output_dir(df.sparkSession, "passes")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder name under the shared folder that no earlier run has used.

    Jobs write every run into a fresh folder and never delete older ones; the newest
    folder is the current version of a table.
    """
    return f"{shared_dir(spark)}/{name}/run-{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def cluster_conf(input_bytes: int, executor_cores: int, executors: int,
                 target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Settings for a large run, derived from the input size and the cluster shape.

    The initial shuffle partition count is sized so the largest stage (the deduplication
    shuffle of the whole event log) gets about ``target_partition_bytes`` per task, never
    fewer than two waves of tasks; adaptive execution then merges small partitions
    (advisory size) and splits skewed ones.  Joins are broadcast only after adaptive
    execution has measured the small side (the planning-time threshold is off, since
    estimates from compressed file sizes can be far too low).  Streaming state goes to
    RocksDB so the deduplication state can exceed executor memory.
    """
    slots = max(1, executor_cores * executors)
    partitions = max(2 * slots, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
    }
