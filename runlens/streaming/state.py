"""A table with one row per key that micro-batches keep up to date.

Its rows lie in buckets by a hash of the key.  A batch rewrites the buckets that it has rows
for, in a folder of its own, and then writes a list that says in which batch's folder each
bucket now is.  The list appears at once, so a batch counts wholly or not at all, and one that
is tried again starts from the list of the batch before it.  Readers go by the latest list.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runlens.streaming.source import read_batches, write_batch

#: Buckets that a state is divided into, unless its job says otherwise.
BUCKETS = 64

_LIST = "bucket int, written_by bigint"


def _folders(state: str, buckets: dict[int, int]) -> list[str]:
    return [f"{state}/rows/batch_id={batch}/bucket={bucket}" for bucket, batch in sorted(buckets.items())]


def _buckets(spark: SparkSession, state: str, batch_id: int) -> dict[int, int]:
    rows = spark.read.schema(_LIST).parquet(f"{state}/buckets/batch_id={batch_id}").collect()
    return {row["bucket"]: row["written_by"] for row in rows}


def merge_batch(
    new: DataFrame,
    batch_id: int,
    state: str,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    buckets: int = BUCKETS,
) -> DataFrame:
    """Merge the rows of one micro-batch into the state and return all its rows.

    ``combine`` makes one row per key of old and new ones.

    All batches of a state must be given the same number of ``buckets``.
    """
    spark = new.sparkSession
    held = _buckets(spark, state, batch_id - 1) if batch_id else {}
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias("bucket")
    touched = {row["bucket"] for row in new.select(bucket).distinct().collect()} if buckets > 1 else {0}
    if touched:
        old = _folders(state, {value: held[value] for value in touched if value in held})
        both = new.unionByName(spark.read.schema(new.schema).parquet(*old)) if old else new
        rows, folder = combine(both), f"{state}/rows/batch_id={batch_id}"
        if buckets > 1:
            rows = rows.select("*", bucket).repartitionByRange("bucket", *keys)
            rows.write.mode("overwrite").partitionBy("bucket").parquet(folder)
        else:
            rows.write.mode("overwrite").parquet(f"{folder}/bucket=0")
    now = held | dict.fromkeys(touched, batch_id)
    write_batch(spark.createDataFrame([*now.items()], _LIST).coalesce(1), batch_id, f"{state}/buckets")
    return _read(spark, state, now, new.schema)


def _read(spark: SparkSession, state: str, buckets: dict[int, int], schema: StructType | str) -> DataFrame:
    folders = _folders(state, buckets)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_state(spark: SparkSession, state: str, schema: str) -> DataFrame:
    """The rows of the state after the latest batch."""
    latest = read_batches(spark, f"{state}/buckets").agg(F.max("batch_id")).first()[0]
    return _read(spark, state, {} if latest is None else _buckets(spark, state, latest), schema)
