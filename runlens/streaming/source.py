"""The audit log as a stream, and folders of micro-batches that can be read back.

The stream source is Spark's file source: new files dropped into the source
folder are picked up, and a restart resumes from the checkpoint.  Jobs write each
micro-batch to a ``batch_id=N`` folder, which a retry overwrites, so each batch lands
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Full schema of the audit log as the stream reads it.
AUDIT_LOG_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("dttm", T.TimestampType()),
        T.StructField("dag_id", T.StringType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("map_index", T.IntegerType()),
        T.StructField("event", T.StringType()),
        T.StructField("execution_date", T.TimestampType()),
        T.StructField("owner", T.StringType()),
        T.StructField("extra", T.StringType()),
    ]
)

#: Files that one micro-batch takes in, in bytes, so that a first run works through a backlog in steps.
BATCH_BYTES = 64 << 30


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def audit_stream(
    spark: SparkSession, folder: str, name: str = "audit_log", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the audit log of a snapshot folder; Spark takes files in the order of their modification times.

    A micro-batch takes ``max_files_per_trigger`` files, or else files of up to ``BATCH_BYTES``.

    ``name.parquet`` may be a folder of files (a growing log) or one file in
    ``folder``; in the latter case the folder is watched for that file name.
    """
    reader = spark.readStream.schema(AUDIT_LOG_STREAM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def write_batch(rows: DataFrame, batch_id: int, folder: str) -> None:
    """Write one micro-batch's rows, in place of what an interrupted try of it has left."""
    rows.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """The rows that micro-batches have written to ``folder``, with their ``batch_id``; only earlier ones with ``before``."""
    rows = spark.read.parquet(folder)
    return rows if before is None else rows.where(F.col("batch_id") < before)


def _start(writer, table: str | None):
    return writer.toTable(table) if table else writer.start()


def run_until_caught_up(writer, checkpoint: str, table: str | None = None):
    """Process everything available now, into ``table`` if one is named, and wait for the end."""
    query = _start(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True), table)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_continuously(writer, checkpoint: str, every: str = "1 minute", table: str | None = None):
    """Start a long-running query with a micro-batch every ``every``; returns the handle."""
    return _start(writer.option("checkpointLocation", checkpoint).trigger(processingTime=every), table)
