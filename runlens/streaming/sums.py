"""Row counts that micro-batches add to, merged from time to time.

Batches are written in generations.  The first batch of a generation merges all earlier counts
before it writes its own, so a reader needs the merged counts and the batches of the latest
generation only, however long the stream has been running.  A batch that is tried again
overwrites its own counts, and merged counts that are complete are left as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runlens.streaming.source import write_batch

#: Batches in a generation; it must stay the same for as long as a stream goes on.
GENERATION_BATCHES = 100


def _batches(folder: str, generation: int) -> str:
    return f"{folder}/batches/generation={generation}"


def _merged(folder: str, generation: int) -> str:
    return f"{folder}/merged/generation={generation}"


def _latest_generation(spark: SparkSession, folder: str) -> int:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/batches")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return max(int(entry.getPath().getName().partition("=")[2]) for entry in found)


def _is_complete(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def _sums(spark: SparkSession, folder: str, generation: int, schema: StructType) -> DataFrame:
    parts = [_batches(folder, generation), *([_merged(folder, generation)] if generation else [])]
    rows = [spark.read.schema(schema).parquet(part).select(*schema.names) for part in parts]
    rows = rows[0].unionByName(rows[1]) if generation else rows[0]
    return rows.groupBy(*[name for name in schema.names if name != "row_count"]).agg(F.sum("row_count").alias("row_count"))


def add_counts(counts: DataFrame, batch_id: int, folder: str) -> None:
    """Add a micro-batch's ``row_count`` for each combination of its other columns."""
    spark, (generation, place) = counts.sparkSession, divmod(batch_id, GENERATION_BATCHES)
    if generation and not place and not _is_complete(spark, _merged(folder, generation)):
        earlier = _sums(spark, folder, generation - 1, counts.schema)
        earlier.write.mode("overwrite").parquet(_merged(folder, generation))
    write_batch(counts, batch_id, _batches(folder, generation))


def read_counts(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The sums over all batches; ``schema`` names the columns that were added, ``row_count`` among them."""
    return _sums(spark, folder, _latest_generation(spark, folder), StructType.fromDDL(schema))
