"""Session helpers: recommended Spark settings and the shared work folder."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from
# runtime sizes (a broadcast only happens when the measured side is under the
# threshold) and splits skewed partitions; ANSI mode makes overflow fail loudly.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "portrecon", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def size_for_input(spark: SparkSession, input_bytes: int, partition_bytes: int = 256 * 2**20,
                   max_partitions: int = 50_000) -> int:
    """Size shuffle partitions and file splits for an input of ``input_bytes``.

    About one shuffle partition per ``partition_bytes`` of input (at least two
    per core, at most ``max_partitions``); adaptive execution then coalesces
    small ones towards half that size. Returns the partition count set.
    """
    cores = spark.sparkContext.defaultParallelism
    n = min(max_partitions, max(2 * cores, math.ceil(input_bytes / partition_bytes)))
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(min(partition_bytes, 512 * 2**20)))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(partition_bytes // 2))
    return n


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write state, versions or outboxes place them under this folder
    so every executor sees them and they survive executor loss. Only a
    local-mode session without the setting gets a fresh local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A local session is one machine, so a local folder is visible to all of its tasks.
        root = tempfile.mkdtemp(prefix="portrecon-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs that write"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/portrecon/{job}/{uuid.uuid4().hex}"
