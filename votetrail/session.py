"""Spark session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Archive payloads are large values: cap Arrow batches by bytes, not only by rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.execution.arrow.maxBytesPerOutputBatch": str(64 * 1024 * 1024),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Target size of one shuffle partition when sizing a session for its input.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def sized_conf(input_bytes: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict:
    """Shuffle settings for jobs reading about ``input_bytes`` of Parquet.

    Shuffles start with enough partitions for each to hold about
    ``target_partition_bytes`` (ordered scans use the same count for their
    range segments), and adaptive execution coalesces small ones back to the
    advisory size, so one setting serves both small and very large inputs.
    """
    partitions = max(200, -(-int(input_bytes) // int(target_partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(int(target_partition_bytes)),
        "spark.sql.files.maxPartitionBytes": str(int(target_partition_bytes)),
    }


def table_bytes(root: str, names: tuple = ("machine_log", "log_lines", "bundle_members")) -> int:
    """Bytes of the named Parquet tables below ``root`` (files or folders), from one listing."""
    import pyarrow.fs as pafs

    uri = root if "://" in root else "file://" + os.path.abspath(root)
    fs, base = pafs.FileSystem.from_uri(uri)
    total = 0
    for name in names:
        path = f"{base.rstrip('/')}/{name}.parquet"
        info = fs.get_file_info(path)
        if info.type == pafs.FileType.File:
            total += info.size
        elif info.type == pafs.FileType.Directory:
            total += sum(i.size or 0 for i in fs.get_file_info(pafs.FileSelector(path, recursive=True))
                         if i.type == pafs.FileType.File)
    return total


def shuffle_parts(rows: int, small: int = 250_000, large: int = 1_500_000) -> int | None:
    """How many parts to shuffle ``rows`` log rows into, so that a task's share stays small; None: let Spark choose.

    Adaptive execution merges parts by their compressed bytes, which can be many
    times larger once a task sorts them.  Up to 200 parts, Spark writes a shuffle
    without holding its rows in memory, so there are more only for very long tables.
    """
    return max(min(-(-rows // small), 200), -(-rows // large)) if rows > 8 * small else None


def build_session(master: str | None = None, app_name: str = "votetrail",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    For large inputs pass ``conf=sized_conf(table_bytes(root))`` (plus any
    cluster settings) so shuffles and range segments are sized for the data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a temporary one only in local mode when none is set."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="votetrail-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir() or base


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder below the cluster's shared checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is readable by every executor,
    so tables written there survive the loss of any one machine.  When the
    setting is absent and Spark runs in local mode, a temporary folder is set as
    the checkpoint folder; on a cluster the setting is required.
    """
    base = ensure_checkpoint_dir(spark)
    path = "/".join([base.rstrip("/"), *parts, uuid.uuid4().hex])
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
