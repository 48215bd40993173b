"""Merging the small files that appends leave in a warehouse table.

Each month with more files than its size calls for is written anew, sorted, and the table is
pointed at the new files once they are complete.  So readers find every row once at any time,
and a stopped run has either merged a month or not touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.jobs.archive import settle_move
from runlens.specs import LOGS_TABLE, TableSpec
from runlens.warehouse.catalog import quote
from runlens.warehouse.tables import new_version, point_partitions, write_month

TARGET_BYTES = 128 << 20


def month_files(spark: SparkSession, spec: TableSpec, target_bytes: int = TARGET_BYTES) -> dict[int, tuple[int, int]]:
    """For each month its number of data files, and how many of about the target size would hold it."""
    files = spark.table(quote(spec.database, spec.table)).select("part_month", "_metadata.file_path", "_metadata.file_size").distinct()
    months = files.groupBy("part_month").agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes")).collect()
    return {row["part_month"]: (row["files"], max(1, -(-row["bytes"] // target_bytes))) for row in months}


def compact_table(spark: SparkSession, spec: TableSpec = LOGS_TABLE, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge files month by month; return rows, range of keys and number of files before and after for each.

    A merged month may turn out smaller and need still fewer files, so months are looked at
    again until none has too many.  Another run then finds nothing to do.
    """
    name = quote(spec.database, spec.table)
    settle_move(spark, spec)
    before = now = month_files(spark, spec, target_bytes)
    while crowded := {month: wanted for month, (files, wanted) in now.items() if files > wanted}:
        for month, wanted in sorted(crowded.items()):
            folder = f"{new_version(spark, spec)}/part_month={month}"
            write_month(spark.table(name).where(F.col("part_month") == month), spec, folder, files=wanted)
            point_partitions(spark, name, "part_month", {month: folder})
        now = month_files(spark, spec, target_bytes)
    counts = [(month, files, now[month][0]) for month, (files, _) in before.items()]
    files = spark.createDataFrame(counts, "part_month int, files_before bigint, files_after bigint")
    rows = spark.table(name).groupBy("part_month").agg(
        F.count("*").alias("row_count"), F.min(spec.sort_key).alias(f"first_{spec.sort_key}"), F.max(spec.sort_key).alias(f"last_{spec.sort_key}")
    )
    return rows.join(F.broadcast(files), "part_month")
