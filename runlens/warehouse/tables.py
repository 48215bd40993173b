"""Writing partitioned warehouse tables: sorted files, append, and replacement by partition.

New contents of a partition are written to a folder of their own, a version, before the
catalog's entry of the partition is pointed at it.  So the table always exists, and each
partition has either its old rows or its new ones.  Former versions stay until the operator's
retention policy removes them, so running readers are not disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.session import run_suffix
from runlens.specs import TableSpec
from runlens.warehouse.catalog import create_table, quote, table_exists, table_location


def monthly_sorted_layout(cleaned: DataFrame, spec: TableSpec) -> DataFrame:
    """Lay rows out by month and sort key, so every written file is sorted.

    Range partitioning on (month, key) splits a month that is too big for one
    task across several tasks instead of sending it to one, and keeps each
    file's key range narrow, which makes Parquet min/max statistics useful
    for filters on the sort key.
    """
    keys = ["part_month", spec.sort_key]
    return cleaned.repartitionByRange(*keys).sortWithinPartitions(*keys)


def new_version(spark: SparkSession, spec: TableSpec) -> str:
    """A folder for new partitions of a table that nothing else uses."""
    return f"{table_location(spark, spec)}_versions/{run_suffix()}"


def partition_values(spark: SparkSession, name: str) -> set[int]:
    """Values of the one, whole-numbered partition column that a table has partitions for."""
    return {int(row[0].partition("=")[2]) for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}


def point_partitions(spark: SparkSession, name: str, column: str, folders: dict[int, str]) -> None:
    """Let the given partitions of a table read their files from these folders, one after the other."""
    held = partition_values(spark, name)
    for value, folder in sorted(folders.items()):
        partition, location = f"PARTITION ({quote(column)} = {value})", "'" + folder.replace("'", "\\'") + "'"
        if value in held:
            spark.sql(f"ALTER TABLE {name} {partition} SET LOCATION {location}")
        else:
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition} LOCATION {location}")
    spark.catalog.refreshTable(name)


def partition_location(spark: SparkSession, name: str, column: str, value: int) -> str | None:
    """The folder that a partition reads its files from, or None without such a partition."""
    if value not in partition_values(spark, name):
        return None
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name} PARTITION ({quote(column)} = {value})")
    return described.where("col_name = 'Location'").first()["data_type"]


def write_month(rows: DataFrame, spec: TableSpec, folder: str, files: int | None = None) -> None:
    """Write the rows of one month, sorted, to a folder that a partition can be pointed at."""
    parts = rows.repartitionByRange(files, spec.sort_key) if files else rows.repartitionByRange(spec.sort_key)
    columns = [name for name in spec.target_schema.names if name != "part_month"]
    parts.sortWithinPartitions(spec.sort_key).select(*columns).write.parquet(folder)


def full_refresh(cleaned: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace the whole table with ``cleaned``; return the table read back.

    A write that fails leaves the table as it was.  Readers find every month at any time;
    months missing from ``cleaned`` go last.  Only a table whose columns have changed is
    dropped and created anew.
    """
    spark = cleaned.sparkSession
    version = new_version(spark, spec)
    rows = monthly_sorted_layout(cleaned, spec).select(*spec.target_schema.names)
    rows.write.partitionBy("part_month").parquet(version)
    written = spark.read.schema(spec.target_schema).parquet(version).select("part_month").distinct()
    months = {row["part_month"]: f"{version}/part_month={row['part_month']}" for row in written.collect()}

    name = quote(spec.database, spec.table)
    held = table_exists(spark, spec.database, spec.table)
    same = held and spark.table(name).schema.simpleString() == spec.target_schema.simpleString()
    create_table(spark, spec, recreate=held and not same, location=version)
    point_partitions(spark, name, "part_month", months)
    for month in partition_values(spark, name) - set(months):
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (part_month = {month})")
    location = version.replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")  # where later appends put further months
    spark.catalog.refreshTable(name)
    return spark.table(name)


def typed_append(cleaned: DataFrame, spec: TableSpec) -> DataFrame:
    """Append rows to the table, matching columns by name; duplicates are kept.

    Existing partitions are never rewritten: new files are added beside them.
    """
    spark = cleaned.sparkSession
    name = quote(spec.database, spec.table)
    columns = [f.name for f in spec.target_schema.fields]
    writer = monthly_sorted_layout(cleaned, spec).select(*columns).write.mode("append").format("parquet")
    if not table_exists(spark, spec.database, spec.table):
        writer = writer.option("path", table_location(spark, spec))
    writer.partitionBy("part_month").saveAsTable(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def partition_summary(table_frame: DataFrame, key: str) -> DataFrame:
    """Row count and key range per month of a written table."""
    return table_frame.groupBy("part_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
    )
