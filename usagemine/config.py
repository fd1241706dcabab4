"""Session-level settings shared by the jobs: default thresholds and work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Known executables: the execution log names private builds by long home-directory
# paths, so launches whose exec_path has this many characters or more are left out.
KNOWN_EXEC_MAX_LEN = 20

# Up to this many shuffle partitions a task writes all of them at once, and above it one after another
# (Spark's default of spark.shuffle.sort.bypassMergeThreshold).
BYPASS_MERGE_PARTITIONS = 200


def checkpoint_base(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions without one.

    On a cluster the folder named by ``spark.checkpoint.dir`` is shared storage
    that every executor reaches and that outlives any one machine.  Only a local
    session without that setting gets a private temporary folder, which then
    also becomes the session's checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        base = tempfile.mkdtemp(prefix="usagemine-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used after the expensive mining steps, whose results are otherwise lazy and
    would be recomputed by every later action; a reliable checkpoint also means a
    lost executor does not send the job back to the start.
    """
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    For intermediate tables that several later steps scan: each reads only the
    columns it needs, and a lost executor re-reads files instead of redoing the work.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, name: str) -> str:
    """Return a fresh folder for intermediate tables and outputs of one job run.

    The folder is new for every call and lives under :func:`checkpoint_base`.
    """
    return os.path.join(checkpoint_base(spark), "usagemine", f"{name}-{uuid.uuid4().hex[:12]}")


def scale_settings(input_bytes: int, executor_cores_total: int, partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Spark settings sized for an input of ``input_bytes`` on ``executor_cores_total`` cores.

    Scan splits and shuffle partitions target ``partition_bytes`` each, so a task's
    data fits an executor's memory share with room to spill, and there are at
    least three tasks per core; adaptive execution then merges small shuffle
    partitions, splits skewed ones and picks broadcast joins from measured sizes.
    Shuffled rows repeat names and library paths that columns store once, so they are
    compressed with Zstandard.  With few partitions Spark would hold one of its buffers
    for each of them at the same time, so the default codec stays there.
    Pass the result to ``SparkSession.builder.config(map=...)`` or ``--conf``.
    """
    shuffle_partitions = max(3 * executor_cores_total, -(-input_bytes // partition_bytes))
    codec = {"spark.io.compression.codec": "zstd"} if shuffle_partitions > BYPASS_MERGE_PARTITIONS else {}
    return codec | {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024**2),
    }
