"""Spark session settings and the shared folder where jobs store their tables."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (runtime coalescing,
# skew-join splitting, broadcast conversion), ANSI semantics and UTC time.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

STORE_CONF = "cohortlens.store"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "cohortlens") -> SparkSession:
    """A local session with the recommended settings, for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("COHORTLENS_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_local_checkpoints: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    In local mode, when the setting is unset, a fresh folder is made once per
    application and used as the context's checkpoint folder; on a cluster an
    unset folder is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or _local_checkpoints.get(sc.applicationId)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="cohortlens-checkpoint-")
    sc.setCheckpointDir(folder)
    _local_checkpoints[sc.applicationId] = folder
    return folder


def store_dir(spark: SparkSession, root: str) -> str:
    """Folder of the tables derived from the exports under root.

    It is cohortlens.store when set, else a folder inside the checkpoint folder;
    each root gets its own sub-folder.
    """
    base = spark.conf.get(STORE_CONF, None) or os.path.join(checkpoint_dir(spark), "cohortlens-store")
    digest = hashlib.sha1(os.path.abspath(root).encode("utf-8")).hexdigest()[:16]
    return os.path.join(base, digest)


def materialize(df):
    """Keep a small derived table (file metadata) in executor memory, spilling to disk.

    It is built by the first plan that reads it and reused by every later one
    instead of being derived again. Its lineage is a few scans of the file
    listing, so a lost block is cheap to recompute.
    """
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)
