"""What a refresh would change, month by month, before it replaces anything."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.jobs.refresh import TABLES
from runlens.operators.normalize import clean
from runlens.session import use_utc
from runlens.specs import TableSpec
from runlens.warehouse.catalog import quote, table_exists


def changes_by_month(loaded: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Rows of two tables with the same columns, and how many would be added and removed, per ``part_month``.

    Whole rows are compared.  One that is in both, but not equally often, counts by the difference.
    """
    columns = loaded.columns
    sides = [F.lit(side).cast("bigint").alias(name) for side, name in ((1, "_here"), (0, "_there"))]
    both = loaded.select("*", *sides).unionByName(
        snapshot.select(*columns, F.lit(0).cast("bigint").alias("_here"), F.lit(1).cast("bigint").alias("_there"))
    )
    counted = both.groupBy(*columns).agg(F.sum("_here").alias("_here"), F.sum("_there").alias("_there"))
    return counted.groupBy("part_month").agg(
        F.sum("_here").alias("loaded_rows"),
        F.sum("_there").alias("snapshot_rows"),
        F.sum(F.greatest(F.col("_there") - F.col("_here"), F.lit(0))).alias("added_rows"),
        F.sum(F.greatest(F.col("_here") - F.col("_there"), F.lit(0))).alias("removed_rows"),
    )


def preview_refresh(
    spark: SparkSession, snapshots: Mapping[str, DataFrame], tables: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """For each table and month the rows loaded now, those of the snapshot, and what a refresh would add and remove.

    Nothing is written, and rules are not checked.  A table that does not exist yet counts as empty.
    """
    use_utc(spark)
    result = None
    for spec in tables:
        fresh = clean(snapshots[spec.source], spec)
        held = spark.table(quote(spec.database, spec.table)) if table_exists(spark, spec.database, spec.table) else fresh.limit(0)
        changes = changes_by_month(held, fresh).select(F.lit(spec.table).alias("table_name"), "*")
        result = changes if result is None else result.unionByName(changes)
    return result
