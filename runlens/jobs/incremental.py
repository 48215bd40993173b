"""Incremental load of the cleaned logs table: append rows not loaded yet.

Each run validates its batch as the full load does, cleans it, keeps one row
per audit id (rows sharing an id are copies), removes ids the target already
holds, and appends the rest.  Loaded partitions are never rewritten.  After
the append, a progress record (rows appended, highest id) is appended to a
small Parquet log beside the table, so operators can see what each run did.

Exactly-once holds across stops because the anti-join compares against the
target itself: rows committed by an interrupted run are found and skipped.
Only the target's ``log_id`` column is read for that comparison, and only
within the batch's id range, which Parquet statistics prune to the few files
that can overlap it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.operators.normalize import clean_logs
from runlens.operators.validate import check_snapshot
from runlens.session import use_utc
from runlens.specs import TableSpec
from runlens.warehouse.catalog import create_database, create_table, quote, table_location
from runlens.warehouse.tables import typed_append


def progress_path(spark, spec: TableSpec) -> str:
    return f"{table_location(spark, spec)}_progress"


def append_new_logs(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Append the audit rows of ``batch`` whose id ``spec``'s table lacks.

    Returns the target table read back.
    """
    spark = batch.sparkSession
    use_utc(spark)
    check_snapshot(batch, spec)
    declared = batch.select(*[f.name for f in spec.source_schema.fields])
    create_database(spark, spec.database)
    create_table(spark, spec)
    fresh = clean_logs(declared).dropDuplicates(["log_id"])
    # Only loaded ids inside the batch's id range can match; the filter
    # reaches the Parquet scan, whose id-sorted files are mostly skipped.
    lowest, highest = declared.agg(F.min("id"), F.max("id")).collect()[0]
    loaded = (
        spark.table(quote(spec.database, spec.table))
        .select("log_id")
        .filter(F.col("log_id").between(lowest, highest))
    )
    fresh = fresh.join(loaded, "log_id", "left_anti")
    staged = fresh.persist()
    try:
        summary = staged.agg(
            F.count(F.lit(1)).alias("rows_appended"), F.max("log_id").alias("max_log_id")
        ).collect()[0]
        if summary["rows_appended"]:
            typed_append(staged, spec)
    finally:
        staged.unpersist()
    record = spark.createDataFrame(
        [(uuid.uuid4().hex, dt.datetime.now(dt.timezone.utc), int(summary["rows_appended"]),
          summary["max_log_id"])],
        "run_id string, finished_at timestamp, rows_appended bigint, max_log_id bigint",
    )
    record.coalesce(1).write.mode("append").parquet(progress_path(spark, spec))
    return spark.table(quote(spec.database, spec.table))
