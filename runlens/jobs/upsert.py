"""Current-state table of task instances, merged from successive snapshots.

The table has one row for each task instance and is divided into buckets by a hash of the
instance's key.  A merge reads and rewrites only the buckets that the snapshot has rows for:
their rows and the incoming ones are reduced to one current row per key (see
:func:`runlens.operators.instances.current_instances`), written to new folders, and then the
table is pointed at these.  Merging the same snapshot again, or its rows in any order or
batching, yields the same rows, so a stopped merge is simply run again.

Former folders are left for the operator's retention policy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators.instances import INSTANCE_KEY, current_instances
from runlens.session import new_scratch_path, run_suffix, use_utc
from runlens.sources.snapshots import read_snapshot, source_path
from runlens.warehouse.catalog import create_database, database_location, quote, table_exists
from runlens.warehouse.tables import point_partitions

STATE_COLUMNS = (
    *INSTANCE_KEY,
    "state",
    "try_number",
    "start_date",
    "end_date",
    "duration",
)

_STATE_DDL = (
    "dag_id string, task_id string, run_id string, map_index int, state string, try_number int, "
    "start_date timestamp, end_date timestamp, duration double, bucket int"
)

#: Buckets of a new table; one should fit into some files of a usual size.
BUCKETS = 64
_BUCKETS = "runlens.buckets"


def _bucket(count: int) -> Column:
    return F.pmod(F.xxhash64(*INSTANCE_KEY), F.lit(count)).cast("int")


def merge_task_instances(
    snapshot: DataFrame, database: str, table_name: str = "task_instance_current", buckets: int = BUCKETS
) -> DataFrame:
    """Merge ``snapshot`` into the current-state table; return its rows.

    ``buckets`` counts when the table is created.
    """
    spark: SparkSession = snapshot.sparkSession
    use_utc(spark)
    create_database(spark, database)
    name, location = quote(database, table_name), f"{database_location(spark, database)}/{table_name}"
    if not table_exists(spark, database, table_name):
        place = location.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {name} ({_STATE_DDL}) USING parquet PARTITIONED BY (bucket) LOCATION '{place}' "
            f"TBLPROPERTIES ('{_BUCKETS}' = '{buckets}')"
        )
    properties = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    bucket = _bucket(int(properties[_BUCKETS]))

    incoming = snapshot.select(*STATE_COLUMNS)
    touched = [row["bucket"] for row in incoming.select(bucket.alias("bucket")).distinct().collect()]
    held = spark.table(name).where(F.col("bucket").isin(touched)).select(*STATE_COLUMNS)
    merged = current_instances(held.unionByName(incoming), STATE_COLUMNS).select(*STATE_COLUMNS, bucket.alias("bucket"))
    version = f"{location}_versions/{run_suffix()}"
    merged.repartitionByRange("bucket", *INSTANCE_KEY).write.partitionBy("bucket").parquet(version)
    point_partitions(spark, name, "bucket", {value: f"{version}/bucket={value}" for value in touched})
    return spark.table(name).select(*STATE_COLUMNS)


def upsert_task_instances(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Merge the task-instance snapshot of ``folder`` into the current-state table of ``database``.

    Without ``database`` the table starts empty, in a new one.
    """
    if database is None:
        database = f"orchestration_state_{run_suffix()}"
        create_database(spark, database, new_scratch_path(spark, "state-warehouse"))
    snapshot = read_snapshot(spark, source_path(folder, "task_instance"))
    return merge_task_instances(snapshot, database)


# Expected rows, as DuckDB SQL, for the merged current-state table.
UPSERT_TASK_INSTANCES_SQL = """
SELECT dag_id, task_id, run_id, map_index, state, try_number, start_date, end_date, duration
FROM task_instance
QUALIFY ROW_NUMBER() OVER (
  PARTITION BY dag_id, task_id, run_id, map_index
  ORDER BY end_date IS NOT NULL DESC, end_date DESC, start_date IS NOT NULL DESC,
           start_date DESC, try_number DESC NULLS LAST, state NULLS LAST) = 1
"""
