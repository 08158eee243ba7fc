"""Where jobs keep their staged tables, checkpoints and outputs.

Jobs that must write (count tables, quarantine tables, published models,
stream checkpoints) put each run in a fresh folder under the session's
checkpoint directory (``spark.checkpoint.dir``), which on a cluster is a
shared file system every executor can reach. A local session without that
setting gets a private temporary folder, which is only safe because every
task runs on the same machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set up for local sessions only."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder of the cluster"
        )
    root = tempfile.mkdtemp(prefix="trilex-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder path for one run of job ``name``."""
    return f"{checkpoint_root(spark).rstrip('/')}/trilex-runs/{name}-{uuid.uuid4().hex[:12]}"


# Settings the jobs are designed for. Adaptive execution re-plans joins from
# runtime sizes and splits skewed join partitions (a hot word or context);
# coalescing keeps small stages from running thousands of tiny tasks.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def with_recommended_conf(builder):
    """A session builder carrying :data:`RECOMMENDED_CONF`."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder
