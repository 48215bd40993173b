"""Analytics over the audit log: activity, people, commands, data quality.

Conventions shared by these queries: days, hours and months are UTC; a
missing event time counts as 1970-01-01 where a query says so; owners, DAG ids
and events are compared exactly (case, white space and Unicode form matter);
repeated rows count each time unless a query deduplicates by id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.functions.columns import day_or_epoch, epoch, iso_weekday, month_key, seconds_between
from runlens.functions.text import normalize_owner_key, valid_json
from runlens.operators.sessions import sessionize
from runlens.operators.sketches import frequent_items
from runlens.plans.reports import arg_max_smallest_tie
from runlens.session import use_utc
from runlens.sources.snapshots import table

# Task life-cycle events written by the scheduler and workers; every other
# event is an action by a person (web UI) or a command-line call.
LIFECYCLE_EVENTS = ("running", "success", "failed", "up_for_retry", "up_for_reschedule")
SCHEDULER_EVENTS = LIFECYCLE_EVENTS + ("skipped", "queued")

_HALF_HOUR_US = 30 * 60 * 1_000_000


def _audit(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return table(spark, folder, "audit_log")


def is_person_action(event_col: str = "event"):
    """True for events that are not scheduler or worker events (NULL included)."""
    return ~F.coalesce(F.col(event_col).isin(*SCHEDULER_EVENTS), F.lit(False))


# --- counts -----------------------------------------------------------------


def daily_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows per UTC day and event type."""
    audit = _audit(spark, folder)
    return audit.groupBy(day_or_epoch(F.col("dttm")).alias("day"), "event").agg(
        F.count(F.lit(1)).alias("row_count")
    )


DAILY_EVENT_COUNTS_SQL = """
SELECT COALESCE(CAST(dttm AS DATE), DATE '1970-01-01') AS day, event, COUNT(*) AS row_count
FROM audit_log GROUP BY 1, 2
"""


def hourly_activity_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Audit volume by ISO day of week and hour of day."""
    audit = _audit(spark, folder).filter(F.col("dttm").isNotNull())
    return audit.groupBy(
        iso_weekday(F.col("dttm")).alias("weekday"), F.hour("dttm").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("row_count"))


HOURLY_ACTIVITY_HEATMAP_SQL = """
SELECT CAST(isodow(dttm) AS INTEGER) AS weekday, CAST(hour(dttm) AS INTEGER) AS hour,
       COUNT(*) AS row_count
FROM audit_log WHERE dttm IS NOT NULL GROUP BY 1, 2
"""


def activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per day-DAG-event, day-DAG, day, and in total.

    The finest level is aggregated first; the coarser levels roll up from
    that small result instead of expanding every raw row four times.
    """
    audit = _audit(spark, folder)
    finest = audit.groupBy(
        day_or_epoch(F.col("dttm")).alias("day"),
        F.coalesce(F.col("dag_id"), F.lit("")).alias("dag_id"),
        F.coalesce(F.col("event"), F.lit("")).alias("event"),
    ).agg(F.count(F.lit(1)).alias("rows"))
    rolled = finest.rollup("day", "dag_id", "event").agg(
        F.sum("rows").cast("bigint").alias("row_count"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    )
    return rolled.select(level.cast("int").alias("grouping_level"), "day", "dag_id", "event", "row_count")


ACTIVITY_ROLLUP_SQL = """
SELECT CAST(CASE GROUPING(day, dag_id, event) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
            AS INTEGER) AS grouping_level,
       day, dag_id, event, COUNT(*) AS row_count
FROM (SELECT COALESCE(CAST(dttm AS DATE), DATE '1970-01-01') AS day,
             COALESCE(dag_id, '') AS dag_id, COALESCE(event, '') AS event FROM audit_log)
GROUP BY ROLLUP (day, dag_id, event)
"""


# --- owners -----------------------------------------------------------------


def _owner_day_counts(audit: DataFrame) -> DataFrame:
    return (
        audit.filter(F.col("owner").isNotNull())
        .groupBy(day_or_epoch(F.col("dttm")).alias("day"), "owner")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def top_owners_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The three owners with the most audit rows each day, ranked."""
    counts = _owner_day_counts(_audit(spark, folder))
    w = Window.partitionBy("day").orderBy(F.desc("row_count"), F.asc("owner"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= 3).select("day", "rank", "owner", "row_count")


TOP_OWNERS_PER_DAY_SQL = """
SELECT day, CAST(rank AS INTEGER) AS rank, owner, row_count FROM (
  SELECT day, owner, row_count,
         ROW_NUMBER() OVER (PARTITION BY day ORDER BY row_count DESC, owner) AS rank
  FROM (SELECT COALESCE(CAST(dttm AS DATE), DATE '1970-01-01') AS day, owner, COUNT(*) AS row_count
        FROM audit_log WHERE owner IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""


def most_active_user_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """For each month, the owner with the most audit rows and that count."""
    audit = _audit(spark, folder).filter(F.col("owner").isNotNull())
    counts = audit.groupBy(
        month_key(F.coalesce(F.col("dttm"), epoch())).alias("month"), "owner"
    ).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.groupBy("month").agg(
        arg_max_smallest_tie("owner", "row_count").alias("owner_with_max_activity"),
        F.max("row_count").alias("row_count"),
    )


MOST_ACTIVE_USER_PER_MONTH_SQL = """
SELECT month, owner AS owner_with_max_activity, row_count FROM (
  SELECT COALESCE(CAST(year(dttm) * 100 + month(dttm) AS INTEGER), 197001) AS month,
         owner, COUNT(*) AS row_count
  FROM audit_log WHERE owner IS NOT NULL GROUP BY 1, 2)
QUALIFY ROW_NUMBER() OVER (PARTITION BY month ORDER BY row_count DESC, owner) = 1
"""


def most_active_user_per_day_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Most active owner per day after folding case, outer spaces and Unicode form.

    Rows are first counted per (day, exact owner) on the JVM; only those
    counts, not the raw rows, pass through the Python folding function.
    """
    counts = _owner_day_counts(_audit(spark, folder))
    folded = counts.withColumn("owner_key", normalize_owner_key(F.col("owner"))).filter(
        F.col("owner_key") != ""
    )
    per_key = folded.groupBy("day", "owner_key").agg(F.sum("row_count").alias("row_count"))
    return per_key.groupBy("day").agg(
        arg_max_smallest_tie("owner_key", "row_count").alias("owner_key"),
        F.max("row_count").cast("bigint").alias("row_count"),
    )


MOST_ACTIVE_USER_PER_DAY_NORMALIZED_SQL = """
SELECT day, owner_key, row_count FROM (
  SELECT COALESCE(CAST(dttm AS DATE), DATE '1970-01-01') AS day,
         lower(trim(nfc_normalize(owner), ' ')) AS owner_key, COUNT(*) AS row_count
  FROM audit_log WHERE owner IS NOT NULL GROUP BY 1, 2)
WHERE owner_key <> ''
QUALIFY ROW_NUMBER() OVER (PARTITION BY day ORDER BY row_count DESC, owner_key) = 1
"""


def approx_distinct_owners_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct acting owners per day (HyperLogLog++, 1% standard error)."""
    audit = _audit(spark, folder).filter(F.col("owner").isNotNull())
    return audit.groupBy(day_or_epoch(F.col("dttm")).alias("day")).agg(
        F.approx_count_distinct("owner", rsd=0.01).cast("bigint").alias("approx_owners")
    )


def owner_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """People's web and command-line actions split at gaps over thirty minutes."""
    audit = _audit(spark, folder)
    actions = audit.filter(
        F.col("dttm").isNotNull() & F.col("owner").isNotNull() & is_person_action()
    )
    return sessionize(actions, "owner", "dttm", _HALF_HOUR_US)


OWNER_SESSIONS_SQL = """
WITH actions AS (
  SELECT owner, dttm FROM audit_log
  WHERE dttm IS NOT NULL AND owner IS NOT NULL
    AND (event IS NULL OR event NOT IN ('running', 'success', 'failed', 'up_for_retry',
                                        'up_for_reschedule', 'skipped', 'queued'))),
flagged AS (
  SELECT owner, dttm,
         CASE WHEN LAG(dttm) OVER (PARTITION BY owner ORDER BY dttm) IS NULL
                OR dttm - LAG(dttm) OVER (PARTITION BY owner ORDER BY dttm) > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS opens
  FROM actions),
numbered AS (
  SELECT owner, dttm,
         SUM(opens) OVER (PARTITION BY owner ORDER BY dttm ROWS UNBOUNDED PRECEDING) AS session
  FROM flagged)
SELECT owner, MIN(dttm) AS session_start, MAX(dttm) AS session_end, COUNT(*) AS action_count
FROM numbered GROUP BY owner, session
"""


def dag_ui_attention(spark: SparkSession, folder: str) -> DataFrame:
    """Per DAG: people's actions, distinct acting owners and the latest action time."""
    audit = _audit(spark, folder)
    actions = audit.filter(F.col("dag_id").isNotNull() & is_person_action())
    per_owner = actions.groupBy("dag_id", "owner").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("dttm").alias("_last")
    )
    return per_owner.groupBy("dag_id").agg(
        F.sum("_rows").cast("bigint").alias("action_count"),
        F.count("owner").alias("distinct_owners"),
        F.max("_last").alias("last_action"),
    )


DAG_UI_ATTENTION_SQL = """
SELECT dag_id, COUNT(*) AS action_count, COUNT(DISTINCT owner) AS distinct_owners,
       MAX(dttm) AS last_action
FROM audit_log
WHERE dag_id IS NOT NULL
  AND (event IS NULL OR event NOT IN ('running', 'success', 'failed', 'up_for_retry',
                                      'up_for_reschedule', 'skipped', 'queued'))
GROUP BY dag_id
"""


def cli_command_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Command-line actions per command and worker host (from the JSON details)."""
    audit = _audit(spark, folder).filter(F.col("event").startswith("cli_"))
    doc = F.try_parse_json(valid_json(F.col("extra")))
    host = F.variant_get(doc, "$.host_name", "variant")
    host_name = F.when(
        F.schema_of_variant(host) == "STRING", F.try_variant_get(doc, "$.host_name", "string")
    )
    return audit.groupBy("event", host_name.alias("host_name")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


CLI_COMMAND_USAGE_SQL = """
SELECT event,
       CASE WHEN json_valid(extra) AND json_type(extra) = 'OBJECT'
                 AND json_type(extra, '$.host_name') = 'VARCHAR'
            THEN json_extract_string(extra, '$.host_name') END AS host_name,
       COUNT(*) AS row_count
FROM audit_log WHERE starts_with(event, 'cli_') GROUP BY 1, 2
"""


# --- data quality -------------------------------------------------------------


def duplicate_audit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Audit ids written more than once, and how many distinct versions they have.

    Ids are counted first, from the id column alone; whole rows are compared only for
    those that occur more than once.
    """
    audit = _audit(spark, folder)
    again = audit.groupBy(F.col("id").alias("_id")).agg(F.count("*").alias("_rows")).where("_rows > 1")
    copies = audit.join(again, F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    versions = copies.groupBy(*audit.columns).agg(F.count("*").alias("_copies"))
    return versions.groupBy("id").agg(F.sum("_copies").alias("copies"), F.count("*").alias("distinct_versions"))


DUPLICATE_AUDIT_ROWS_SQL = """
SELECT id, SUM(copies) AS copies, COUNT(*) AS distinct_versions FROM (
  SELECT id, COUNT(*) AS copies FROM audit_log
  GROUP BY id, dttm, dag_id, task_id, map_index, event, execution_date, owner, extra)
GROUP BY id HAVING SUM(copies) > 1
"""


def late_audit_rows(spark: SparkSession, folder: str, id_bucket: int = 1_000_000) -> DataFrame:
    """Audit rows written more than an hour after later events were already recorded.

    ``prior_max`` (latest event time among smaller ids) is a prefix maximum
    in id order.  Ids are cut into buckets of ``id_bucket`` consecutive values:
    each bucket's maximum is a small table whose prefix maxima are computed
    once, and inside a bucket a window carries the running maximum, so no
    task sorts more than one bucket.
    """
    audit = _audit(spark, folder).select("id", "dttm")
    rows = audit.groupBy("id").agg(F.max("dttm").alias("dttm"))
    rows = rows.withColumn("_bucket", F.floor(F.col("id") / id_bucket))
    bucket_max = rows.groupBy("_bucket").agg(F.max("dttm").alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = bucket_max.select("_bucket", F.max("_bmax").over(earlier).alias("_carry"))
    inside = Window.partitionBy("_bucket").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    with_prior = rows.withColumn("_inside", F.max("dttm").over(inside)).join(carried, "_bucket")
    prior = F.greatest(F.col("_inside"), F.col("_carry"))
    lag_s = seconds_between(prior, F.col("dttm"))
    return (
        with_prior.filter(F.col("dttm").isNotNull())
        .withColumn("lag_s", lag_s)
        .filter(F.col("lag_s") > 3600)
        .select("id", "dttm", "lag_s")
    )


LATE_AUDIT_ROWS_SQL = """
WITH rows AS (SELECT DISTINCT id, dttm FROM audit_log),
prior AS (
  SELECT id, dttm,
         MAX(dttm) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM rows)
SELECT id, dttm, (epoch_us(prior_max) - epoch_us(dttm)) / 1e6 AS lag_s
FROM prior
WHERE dttm IS NOT NULL AND epoch_us(prior_max) - epoch_us(dttm) > 3600000000
"""


# --- search -----------------------------------------------------------------

# An analyst's search: one DAG's audit rows in a time window, values bound.
LOG_SEARCH_QUERY = """
SELECT id, dttm, task_id, event, owner
FROM {audit_log}
WHERE dag_id = :dag AND dttm >= :since AND dttm < :until
"""


def search_logs(audit_log: DataFrame, dag: str, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Rows of DAG ``dag`` with ``since <= dttm < until``; parameters are bound."""
    return audit_log.sparkSession.sql(
        LOG_SEARCH_QUERY,
        args={"dag": dag, "since": since, "until": until},
        audit_log=audit_log,
    )


def log_search(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor-polling DAG's audit rows in the first week of February 2024."""
    utc = dt.timezone.utc
    return search_logs(
        _audit(spark, folder),
        "partner_feed_sensor_poll",
        dt.datetime(2024, 2, 1, tzinfo=utc),
        dt.datetime(2024, 2, 8, tzinfo=utc),
    )


LOG_SEARCH_SQL = """
SELECT id, dttm, task_id, event, owner FROM audit_log
WHERE dag_id = 'partner_feed_sensor_poll'
  AND dttm >= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND dttm < TIMESTAMPTZ '2024-02-08 00:00:00+00'
"""


# --- tasks named in the audit log ---------------------------------------------


def approx_heavy_hitter_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Task ids with at least 1% of task-scoped audit rows, in bounded memory."""
    audit = _audit(spark, folder)
    return frequent_items(audit, "task_id", support=0.01, error=0.0025)
