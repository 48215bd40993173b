"""Session settings every job relies on, and the shared scratch folder.

All day, hour and month arithmetic in this package is in UTC, so every entry
point calls :func:`use_utc` before it builds a plan.  Jobs that stage data or cut
lineage use the cluster's shared checkpoint folder (``spark.checkpoint.dir``);
a folder of our own is created only when the session runs in local mode and
names none, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


# Settings the jobs are designed around on a large cluster.  Adaptive execution
# re-plans joins from runtime sizes, splits skewed join partitions and merges
# small shuffle partitions; a high initial partition count lets it size
# partitions for the data instead of the other way round.
CLUSTER_SETTINGS = {
    "spark.sql.session.timeZone": UTC,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def apply_cluster_settings(spark: SparkSession) -> None:
    """Apply the :data:`CLUSTER_SETTINGS` that the application's configuration leaves out.

    Values given at submit time or in the cluster's defaults are kept.
    """
    given = spark.sparkContext.getConf()
    for key, value in CLUSTER_SETTINGS.items():
        if not given.contains(key):
            spark.conf.set(key, value)


def use_utc(spark: SparkSession) -> None:
    """Evaluate timestamps as UTC wall-clock time in this session."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_scratch(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session without
    one gets a fresh folder of its own; on a cluster a missing setting is an
    error, because a machine-local folder is invisible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "jobs stage data and cut lineage there"
        )
    folder = tempfile.mkdtemp(prefix="runlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_suffix() -> str:
    """A short suffix that makes a name unique to one run."""
    return uuid.uuid4().hex[:12]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path under the shared scratch folder that no earlier run has used."""
    return f"{shared_scratch(spark)}/{label}-{uuid.uuid4().hex}"


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that a job created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
