"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and coalesces or splits
# shuffle partitions from runtime statistics; skew-join splitting protects the hot area.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Bytes per file split, and the least initial shuffle partition count. Some jobs shuffle whole
# rows, so the reduce side is sized for the whole input; adaptive execution merges partitions
# where less is shuffled.
SPLIT_BYTES = 512 * 1024 * 1024
MIN_SHUFFLE_PARTITIONS = 200


def scale_conf(input_bytes: int, split_bytes: int = SPLIT_BYTES) -> dict[str, str]:
    """Settings sized for ``input_bytes`` of input: file splits of ``split_bytes`` and an
    initial shuffle partition count that adaptive execution coalesces towards
    ``split_bytes`` per partition; join partitions above four times that are split."""
    partitions = max(MIN_SHUFFLE_PARTITIONS, input_bytes // split_bytes)
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(split_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * split_bytes),
    }


def build_session(master: str | None = None, app_name: str = "blotter", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write (ingest, merged tables, streaming sinks and checkpoints) put their
    output below it when the caller gives no explicit location. It must be on storage that
    every executor sees (HDFS, an object store), never a machine-local path.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect has no SparkContext
        current = None
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder (HDFS or object store) "
        "so that jobs can write outputs and cut lineage"
    )


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/blotter/{job}/{uuid.uuid4().hex}"


def use_shared_checkpoints(spark: SparkSession) -> None:
    """Points the context's checkpoint folder at the session's ``spark.checkpoint.dir`` when
    the setting was given after start-up."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
