"""Session settings and the shared work folder.

Jobs never pick a machine-local folder on a cluster: anything they persist goes
under the folder the cluster names in ``spark.checkpoint.dir``. Only when that
setting is missing (a local session, as in tests) is a fresh folder created.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: ANSI semantics, runtime re-planning, UTC display. Python
# call-site capture for error messages is switched off: it costs several JVM round trips per
# column expression, a third of the time spent building the contact-fact plan.
RECOMMENDED_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def sizing_conf(
    input_bytes: int,
    target_partition_bytes: int = 256 * 1024 * 1024,
    max_shuffle_partitions: int = 200_000,
) -> dict[str, str]:
    """Partition settings for a run over `input_bytes` of Parquet input.

    Scan splits and post-shuffle partitions aim at `target_partition_bytes`,
    so a task's share fits in executor memory whatever the data size. The
    shuffle starts with enough partitions for the whole input (the largest
    shuffles carry about as much as is read); AQE then merges small ones and
    splits skewed ones.
    """
    target = max(1, int(target_partition_bytes))
    partitions = max(8, min(max_shuffle_partitions, -(-int(input_bytes) // target)))
    return {
        "spark.sql.files.maxPartitionBytes": str(target),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target),
    }


def local_session(app_name: str = "callfold", cores: str = "*", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A local session for development and tests, with the UI switched off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and published tables.

    Read from ``spark.checkpoint.dir``; a fresh local folder is made (and set as
    the checkpoint folder) only when the session names none.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    root = tempfile.mkdtemp(prefix="callfold-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure `DataFrame.checkpoint()` has a reliable folder to write to."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_run_tag() -> str:
    """A unique name for one run's output folder."""
    return uuid.uuid4().hex[:12]
