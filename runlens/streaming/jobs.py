"""Streaming jobs over the audit log.

A job has two parts.  ``write_*`` takes one micro-batch and writes what it adds to the
result into a folder of its own.  ``read_*`` combines the folders to the current result.
Both sides hold sums, maxima or pieces, which can be combined in any order, so there is
no watermark: a row counts however late its file arrives, and no state is kept between
batches but the written rows.  A batch that is tried again overwrites its own folder.

The ``(spark, folder)`` functions take in all files that have arrived and return the
current result, which equals the same computation over the batch table.  With ``state``,
a folder for the progress and the written batches, the next call goes on from there;
without it each call starts afresh in a new folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators.normalize import clean_logs
from runlens.operators.sessions import join_pieces, session_pieces
from runlens.plans.audit import LIFECYCLE_EVENTS, is_person_action
from runlens.session import new_scratch_path, run_suffix, use_utc
from runlens.specs import LOGS_TABLE, MAX_UINT32, ORCHESTRATION_LOGS
from runlens.streaming.state import merge_batch, read_state
from runlens.streaming.source import audit_stream, read_batches, run_until_caught_up, write_batch
from runlens.streaming.sums import add_counts, read_counts
from runlens.warehouse.catalog import create_database, quote

_HALF_HOUR_US = 30 * 60 * 1_000_000

#: Failures in one ten-minute window that raise an alert.
ALERT_FAILURES = 3

BatchWriter = Callable[[DataFrame, int, str], None]


def batch_writer(stream: DataFrame, write: BatchWriter, state: str):
    """A stream writer that hands every micro-batch to ``write`` with the job's folder."""
    return stream.writeStream.foreachBatch(lambda batch, batch_id: write(batch, batch_id, state))


def _take_in(spark: SparkSession, folder: str, write: BatchWriter, state: str | None) -> str:
    """Run a job over the files of ``folder`` that it has not seen; return the folder of its written batches."""
    use_utc(spark)
    state = state or new_scratch_path(spark, "stream")
    run_until_caught_up(batch_writer(audit_stream(spark, folder), write, state), f"{state}/checkpoint")
    return state


def first_copies(batch: DataFrame, batch_id: int, written: str) -> DataFrame:
    """One row for each id of ``batch`` that no earlier batch has written to ``written``.

    Only written ids inside the batch's id range are compared; Parquet statistics skip the others' files.
    """
    rows = batch.dropDuplicates(["id"])
    if batch_id == 0:
        return rows
    lowest, highest = batch.agg(F.min("id"), F.max("id")).first()
    earlier = read_batches(batch.sparkSession, written, before=batch_id)
    earlier = earlier.where(F.col("id").between(lowest, highest) | F.col("id").isNull()).select(F.col("id").alias("_id"))
    return rows.join(earlier, F.col("id").eqNullSafe(F.col("_id")), "left_anti")


# --- per-minute event counts ------------------------------------------------------


def write_event_counts(batch: DataFrame, batch_id: int, state: str) -> None:
    minutes = batch.where("dttm IS NOT NULL").groupBy(F.date_trunc("minute", "dttm").alias("window_start"), "event")
    add_counts(minutes.agg(F.count("*").alias("row_count")), batch_id, f"{state}/counts")


def read_event_counts(spark: SparkSession, state: str) -> DataFrame:
    counts = read_counts(spark, f"{state}/counts", "window_start timestamp, event string, row_count bigint")
    window_end = F.col("window_start") + F.expr("INTERVAL 1 MINUTE")
    return counts.select("window_start", window_end.alias("window_end"), "event", "row_count")


def stream_event_counts_per_minute(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Audit events per minute and event type, counted from the stream."""
    return read_event_counts(spark, _take_in(spark, folder, write_event_counts, state))


# --- sliding DAG activity ---------------------------------------------------------


def write_quarter_hour_activity(batch: DataFrame, batch_id: int, state: str) -> None:
    rows = batch.where("dttm IS NOT NULL AND dag_id IS NOT NULL")
    quarters = rows.groupBy("dag_id", F.window("dttm", "15 minutes").start.alias("quarter"))
    add_counts(quarters.agg(F.count("*").alias("row_count")), batch_id, f"{state}/quarters")


def read_sliding_activity(spark: SparkSession, state: str) -> DataFrame:
    """Add up quarter hours; each lies in the four hours that start in it or up to 45 minutes earlier."""
    starts = F.expr("sequence(quarter - INTERVAL 45 MINUTES, quarter, INTERVAL 15 MINUTES)")
    quarters = read_counts(spark, f"{state}/quarters", "dag_id string, quarter timestamp, row_count bigint")
    hours = quarters.select("dag_id", F.explode(starts).alias("window_start"), "row_count")
    return hours.groupBy("dag_id", "window_start").agg(F.sum("row_count").alias("row_count"))


def stream_sliding_dag_activity(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Audit rows per DAG in one-hour windows sliding every fifteen minutes."""
    return read_sliding_activity(spark, _take_in(spark, folder, write_quarter_hour_activity, state))


# --- failure alerts -----------------------------------------------------------------


def write_failures(batch: DataFrame, batch_id: int, state: str) -> None:
    """Write the batch's new failures, and an alert for each window that they bring to the threshold.

    Windows that earlier batches brought there are past it before this batch, so no alert is written twice.
    """
    spark, failures = batch.sparkSession, f"{state}/failures"
    rows = batch.where("event IN ('failed', 'up_for_retry') AND dttm IS NOT NULL AND dag_id IS NOT NULL")
    rows = rows.select("id", "dag_id", F.window("dttm", "10 minutes").start.alias("window_start"))
    write_batch(first_copies(rows, batch_id, failures), batch_id, failures)

    window = ["dag_id", "window_start"]
    known = read_batches(spark, failures, before=batch_id + 1)
    new = known.where(F.col("batch_id") == batch_id)
    first, last = new.agg(F.min("window_start"), F.max("window_start")).first()
    touched = known.where(F.col("window_start").between(first, last)).groupBy(*window).agg(
        F.count("*").alias("failures"), F.count_if(F.col("batch_id") == batch_id).alias("_new")
    )
    reached = (F.col("failures") >= ALERT_FAILURES) & (F.col("failures") - F.col("_new") < ALERT_FAILURES)
    write_batch(touched.where(reached).drop("_new"), batch_id, f"{state}/alerts")


def read_failure_windows(spark: SparkSession, state: str) -> DataFrame:
    counts = read_batches(spark, f"{state}/failures").groupBy("dag_id", "window_start").agg(F.count("*").alias("failures"))
    window_end = F.col("window_start") + F.expr("INTERVAL 10 MINUTES")
    return counts.where(F.col("failures") >= ALERT_FAILURES).select(
        "dag_id", "window_start", window_end.alias("window_end"), "failures"
    )


def stream_failure_alerts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """DAGs with three or more task failures in a ten-minute window; ``state``/alerts holds each alert once."""
    return read_failure_windows(spark, _take_in(spark, folder, write_failures, state))


# --- deduplicated forwarding -----------------------------------------------------------


def write_first_copies(batch: DataFrame, batch_id: int, state: str) -> None:
    write_batch(first_copies(batch, batch_id, f"{state}/rows"), batch_id, f"{state}/rows")


def read_first_copies(spark: SparkSession, state: str) -> DataFrame:
    return read_batches(spark, f"{state}/rows").drop("batch_id")


def stream_dedup_audit_log(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Forward the audit stream with repeated copies of a row removed."""
    return read_first_copies(spark, _take_in(spark, folder, write_first_copies, state))


# --- latest task state ------------------------------------------------------------

_INSTANCE = ["dag_id", "task_id", "map_index", "execution_date"]


_TASK_STATES = (
    "dag_id string, task_id string, map_index int, execution_date timestamp, "
    "last struct<dttm: timestamp, id: bigint, event: string>, events bigint"
)


def write_task_states(batch: DataFrame, batch_id: int, state: str) -> None:
    """Update the state table, one row for each task instance, by the batch's new life-cycle rows."""
    rows = batch.where(F.col("event").isin(*LIFECYCLE_EVENTS) & F.col("dttm").isNotNull())
    rows = rows.dropna(subset=["dag_id", "task_id", "execution_date"]).select("id", *_INSTANCE, "event", "dttm")
    write_batch(first_copies(rows, batch_id, f"{state}/events"), batch_id, f"{state}/events")
    new = batch.sparkSession.read.parquet(f"{state}/events/batch_id={batch_id}")
    states = new.groupBy(*_INSTANCE).agg(F.max(F.struct("dttm", "id", "event")).alias("last"), F.count("*").alias("events"))

    def combine(both: DataFrame) -> DataFrame:
        return both.groupBy(*_INSTANCE).agg(F.max("last").alias("last"), F.sum("events").alias("events"))

    merge_batch(states, batch_id, f"{state}/states", _INSTANCE, combine)


def read_task_states(spark: SparkSession, state: str) -> DataFrame:
    return read_state(spark, f"{state}/states", _TASK_STATES).select(
        *_INSTANCE, F.col("last.event").alias("last_event"), F.col("last.dttm").alias("last_dttm"), "events"
    )


def stream_latest_task_state(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Latest life-cycle event of every task instance, maintained from the stream."""
    return read_task_states(spark, _take_in(spark, folder, write_task_states, state))


# --- owner sessions -------------------------------------------------------------------


def write_session_pieces(batch: DataFrame, batch_id: int, state: str) -> None:
    actions = batch.where(F.col("dttm").isNotNull() & F.col("owner").isNotNull() & is_person_action())
    write_batch(session_pieces(actions, "owner", "dttm", _HALF_HOUR_US), batch_id, f"{state}/pieces")


def read_sessions(spark: SparkSession, state: str) -> DataFrame:
    return join_pieces(read_batches(spark, f"{state}/pieces"), "owner", _HALF_HOUR_US)


def stream_owner_sessions(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """People's web and command-line sessions (thirty-minute gap) from the stream."""
    return read_sessions(spark, _take_in(spark, folder, write_session_pieces, state))


#: The jobs whose batches are combined on reading: what each writes, and how its result is read.
BATCH_JOBS = {
    "event_counts_per_minute": (write_event_counts, read_event_counts),
    "sliding_dag_activity": (write_quarter_hour_activity, read_sliding_activity),
    "failure_alerts": (write_failures, read_failure_windows),
    "dedup_audit_log": (write_first_copies, read_first_copies),
    "latest_task_state": (write_task_states, read_task_states),
    "owner_sessions": (write_session_pieces, read_sessions),
}


# --- cleaned logs to the warehouse -------------------------------------------------------


def _violations() -> F.Column:
    lo = F.timestamp_seconds(F.lit(0))
    hi = F.timestamp_seconds(F.lit(MAX_UINT32))

    def outside(c: str) -> F.Column:
        t = F.date_trunc("second", F.col(c))
        return t.isNotNull() & ~t.between(lo, hi)

    rules = [
        ("null:id", F.col("id").isNull()),
        ("null:event", F.col("event").isNull()),
        ("null:owner", F.col("owner").isNull()),
        ("range:id", ~F.col("id").between(0, MAX_UINT32)),
        ("range:dttm", outside("dttm")),
        ("range:execution_date", outside("execution_date")),
    ]
    return F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in rules])


def validated_clean_logs(stream: DataFrame) -> DataFrame:
    """Cleaned warehouse rows; a row breaking a load rule fails its micro-batch.

    The check is part of the written column, so the failing batch's tasks
    abort and the file sink never commits the batch: nothing of it becomes
    visible, and the query stops with the broken rules in its error.
    """
    checked = stream.withColumn("_broken", _violations())
    cleaned = clean_logs(checked.withColumn("id", F.when(F.col("_broken") == "", F.col("id")).otherwise(
        F.raise_error(F.concat(F.lit("audit batch rejected: "), F.col("_broken")))
    )))
    return cleaned.select(*[f.name for f in ORCHESTRATION_LOGS.fields])


def logs_writer(stream: DataFrame):
    """A stream writer of cleaned rows, partitioned by month; start it with ``toTable``."""
    return validated_clean_logs(stream).writeStream.outputMode("append").format("parquet").partitionBy("part_month")


def stream_logs_to_warehouse(
    spark: SparkSession, folder: str, database: str | None = None, state: str | None = None
) -> DataFrame:
    """Continuously clean audit rows into the month-partitioned logs table, exactly once.

    ``database`` and ``state`` belong together: name both to go on with a table.
    """
    use_utc(spark)
    if database is None:
        database = f"orchestration_stream_{run_suffix()}"
        create_database(spark, database, new_scratch_path(spark, "stream-warehouse"))
    state = state or new_scratch_path(spark, "stream")
    name = quote(database, LOGS_TABLE.table)
    run_until_caught_up(logs_writer(audit_stream(spark, folder)), f"{state}/checkpoint", table=name)
    return spark.table(name).select(*[f.name for f in ORCHESTRATION_LOGS.fields])


# --- expected final results as DuckDB SQL, which equal batch queries ----------

STREAM_EVENT_COUNTS_PER_MINUTE_SQL = """
SELECT date_trunc('minute', dttm) AS window_start, date_trunc('minute', dttm) + INTERVAL 1 MINUTE AS window_end,
       event, COUNT(*) AS row_count
FROM audit_log WHERE dttm IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_SLIDING_DAG_ACTIVITY_SQL = """
SELECT dag_id, window_start, COUNT(*) AS row_count FROM (
  SELECT dag_id, time_bucket(INTERVAL 15 MINUTE, dttm) - k * INTERVAL 15 MINUTE AS window_start
  FROM audit_log, range(4) AS r(k)
  WHERE dttm IS NOT NULL AND dag_id IS NOT NULL)
GROUP BY 1, 2
"""

STREAM_FAILURE_ALERTS_SQL = """
SELECT dag_id, time_bucket(INTERVAL 10 MINUTE, dttm) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, dttm) + INTERVAL 10 MINUTE AS window_end, COUNT(*) AS failures
FROM (SELECT DISTINCT id, dag_id, dttm FROM audit_log
      WHERE event IN ('failed', 'up_for_retry') AND dttm IS NOT NULL AND dag_id IS NOT NULL)
GROUP BY 1, 2, 3 HAVING COUNT(*) >= 3
"""

STREAM_DEDUP_AUDIT_LOG_SQL = """
SELECT id, dttm, dag_id, task_id, map_index, event, execution_date, owner, extra
FROM audit_log QUALIFY ROW_NUMBER() OVER (PARTITION BY id) = 1
"""

STREAM_LATEST_TASK_STATE_SQL = """
SELECT dag_id, task_id, map_index, execution_date,
       arg_max(event, (dttm, id)) AS last_event, MAX(dttm) AS last_dttm, COUNT(*) AS events
FROM (SELECT DISTINCT id, dag_id, task_id, map_index, execution_date, event, dttm FROM audit_log
      WHERE event IN ('running', 'success', 'failed', 'up_for_retry', 'up_for_reschedule')
        AND dttm IS NOT NULL AND dag_id IS NOT NULL AND task_id IS NOT NULL AND execution_date IS NOT NULL)
GROUP BY 1, 2, 3, 4
"""

STREAM_LOGS_TO_WAREHOUSE_SQL = """
SELECT id AS log_id,
       COALESCE(date_trunc('second', dttm), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS log_dttm,
       COALESCE(dag_id, '') AS log_dag_id, COALESCE(task_id, '') AS log_task_id, event AS log_event,
       COALESCE(date_trunc('second', execution_date), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS log_execution_date,
       owner AS log_owner,
       CAST(COALESCE(year(execution_date) * 100 + month(execution_date), 197001) AS INTEGER) AS part_month
FROM audit_log
"""
