"""Analytics over task instances: durations, failures, retries, pools, hosts.

Most queries start from current instances (one row per task-instance key,
see :mod:`runlens.operators.instances`); the reports built for the warehouse
views use every row instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.functions.columns import month_key, seconds_between
from runlens.operators.instances import INSTANCE_KEY, current_instances
from runlens.operators.intervals import HOUR_US, hour_slices, peak_overlap, peak_overlap_per_day
from runlens.operators.matching import next_match
from runlens.operators.ordered import group_sizes_and_ranks, nearest_rank_values, rank_within_groups
from runlens.plans.audit import is_person_action
from runlens.session import use_utc
from runlens.sources.snapshots import table

# DuckDB form of the current-instance rule, shared by the expected-rows SQL below.
CURRENT_INSTANCES_CTE = """
current AS (
  SELECT * FROM task_instance
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY dag_id, task_id, run_id, map_index
    ORDER BY end_date IS NOT NULL DESC, end_date DESC, start_date IS NOT NULL DESC,
             start_date DESC, try_number DESC NULLS LAST, state NULLS LAST, pool, pool_slots DESC) = 1)
"""


def _instances(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return table(spark, folder, "task_instance")


def _current(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return current_instances(_instances(spark, folder), columns)


def _successes(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    cur = _current(spark, folder, ["state", "duration", *columns])
    return cur.filter((F.col("state") == "success") & F.col("duration").isNotNull())


def task_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, min, max and sample standard deviation of successful durations."""
    ok = _successes(spark, folder, [])
    return ok.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("duration").alias("mean_s"),
        F.min("duration").alias("min_s"),
        F.max("duration").alias("max_s"),
        F.stddev_samp("duration").alias("stddev_s"),
    )


TASK_DURATION_STATS_SQL = (
    "WITH "
    + CURRENT_INSTANCES_CTE
    + """
SELECT dag_id, task_id, COUNT(*) AS n, AVG(duration) AS mean_s, MIN(duration) AS min_s,
       MAX(duration) AS max_s, STDDEV_SAMP(duration) AS stddev_s
FROM current WHERE state = 'success' AND duration IS NOT NULL GROUP BY dag_id, task_id
"""
)


def task_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank p50, p90, p99 of successful durations per DAG task."""
    ok = _successes(spark, folder, [])
    return nearest_rank_values(
        ok, ["dag_id", "task_id"], "duration", {"p50": (1, 2), "p90": (9, 10), "p99": (99, 100)}
    ).select("dag_id", "task_id", "n", "p50", "p90", "p99")


TASK_DURATION_PERCENTILES_SQL = (
    "WITH "
    + CURRENT_INSTANCES_CTE
    + """,
ranked AS (
  SELECT dag_id, task_id, duration,
         ROW_NUMBER() OVER (PARTITION BY dag_id, task_id ORDER BY duration) AS r,
         COUNT(*) OVER (PARTITION BY dag_id, task_id) AS n
  FROM current WHERE state = 'success' AND duration IS NOT NULL)
SELECT dag_id, task_id, ANY_VALUE(n) AS n,
       MAX(duration) FILTER (WHERE r = (n + 1) // 2) AS p50,
       MAX(duration) FILTER (WHERE r = (9 * n + 9) // 10) AS p90,
       MAX(duration) FILTER (WHERE r = (99 * n + 99) // 100) AS p99
FROM ranked GROUP BY dag_id, task_id
"""
)


def approx_task_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90, p99 per DAG task in bounded memory per group.

    Spark's percentile summary with accuracy 10,000 has a rank error below
    n / 10,000, so groups under 10,000 rows get exact nearest-rank values.
    """
    ok = _successes(spark, folder, [])
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], 10000)
    return ok.groupBy("dag_id", "task_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "dag_id", "task_id", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def task_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Final-state counts and failure rate per DAG task."""
    cur = _current(spark, folder, ["state"])
    named = ("success", "failed", "upstream_failed", "skipped")
    counts = cur.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("state") == s).alias(s) for s in named],
        F.count_if(~F.coalesce(F.col("state").isin(*named), F.lit(False))).alias("other"),
    )
    decided = F.col("success") + F.col("failed")
    return counts.withColumn("failure_rate", F.when(decided > 0, F.col("failed") / decided))


TASK_FAILURE_RATES_SQL = (
    "WITH "
    + CURRENT_INSTANCES_CTE
    + """
SELECT dag_id, task_id, COUNT(*) AS total,
       COUNT(*) FILTER (WHERE state = 'success') AS success,
       COUNT(*) FILTER (WHERE state = 'failed') AS failed,
       COUNT(*) FILTER (WHERE state = 'upstream_failed') AS upstream_failed,
       COUNT(*) FILTER (WHERE state = 'skipped') AS skipped,
       COUNT(*) FILTER (WHERE state IS NULL OR state NOT IN ('success', 'failed', 'upstream_failed', 'skipped'))
         AS other,
       CASE WHEN COUNT(*) FILTER (WHERE state IN ('success', 'failed')) > 0
            THEN COUNT(*) FILTER (WHERE state = 'failed')
                 / COUNT(*) FILTER (WHERE state IN ('success', 'failed')) END AS failure_rate
FROM current GROUP BY dag_id, task_id
"""
)


def retry_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Finished current instances per DAG and number of attempts."""
    cur = _current(spark, folder, ["state", "try_number"])
    return (
        cur.filter(F.col("state").isin("success", "failed"))
        .groupBy("dag_id", "try_number")
        .agg(F.count(F.lit(1)).alias("instances"))
    )


RETRY_DISTRIBUTION_SQL = (
    "WITH "
    + CURRENT_INSTANCES_CTE
    + """
SELECT dag_id, try_number, COUNT(*) AS instances
FROM current WHERE state IN ('success', 'failed') GROUP BY dag_id, try_number
"""
)


def flaky_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks whose successful instances often needed failed attempts first."""
    ok = _current(spark, folder, ["state"]).filter(F.col("state") == "success")
    failures = table(spark, folder, "task_fail").select(*INSTANCE_KEY).distinct()
    marked = ok.join(failures.withColumn("_failed", F.lit(True)), list(INSTANCE_KEY), "left")
    per_task = marked.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("success_count"),
        F.count("_failed").alias("flaky_count"),
    )
    return per_task.filter(F.col("flaky_count") > 0).withColumn(
        "flaky_share", F.col("flaky_count") / F.col("success_count")
    )


FLAKY_TASKS_SQL = (
    "WITH "
    + CURRENT_INSTANCES_CTE
    + """,
ok AS (
  SELECT c.dag_id, c.task_id,
         EXISTS (SELECT 1 FROM task_fail f WHERE f.dag_id = c.dag_id AND f.task_id = c.task_id
                 AND f.run_id = c.run_id AND f.map_index = c.map_index) AS flaky
  FROM current c WHERE state = 'success')
SELECT dag_id, task_id, COUNT(*) AS success_count, COUNT(*) FILTER (WHERE flaky) AS flaky_count,
       COUNT(*) FILTER (WHERE flaky) / COUNT(*) AS flaky_share
FROM ok GROUP BY dag_id, task_id HAVING COUNT(*) FILTER (WHERE flaky) > 0
"""
)


def queue_wait_by_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Wait between queueing and start, per pool and UTC day of start."""
    cur = _current(spark, folder, ["pool", "queued_dttm", "start_date"]).filter(
        F.col("queued_dttm").isNotNull() & F.col("start_date").isNotNull()
    )
    wait = seconds_between(F.col("start_date"), F.col("queued_dttm"))
    return cur.withColumn("_wait", wait).groupBy("pool", F.to_date("start_date").alias("day")).agg(
        F.count(F.lit(1)).alias("instances"),
        F.avg("_wait").alias("mean_wait_s"),
        F.max("_wait").alias("max_wait_s"),
    )


QUEUE_WAIT_BY_POOL_SQL = (
    "WITH "
    + CURRENT_INSTANCES_CTE
    + """
SELECT pool, CAST(start_date AS DATE) AS day, COUNT(*) AS instances,
       AVG((epoch_us(start_date) - epoch_us(queued_dttm)) / 1e6) AS mean_wait_s,
       MAX((epoch_us(start_date) - epoch_us(queued_dttm)) / 1e6) AS max_wait_s
FROM current WHERE queued_dttm IS NOT NULL AND start_date IS NOT NULL GROUP BY 1, 2
"""
)


def _intervals(spark: SparkSession, folder: str, extra: list[str]) -> DataFrame:
    cur = _current(spark, folder, ["start_date", "end_date", *extra])
    return cur.filter(
        F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("end_date") > F.col("start_date"))
    )


def peak_concurrency_per_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Most task instances running at one instant, per pool and UTC day."""
    spans = _intervals(spark, folder, ["pool"])
    peaks = peak_overlap_per_day(spans, "pool", "start_date", "end_date")
    return peaks.select("pool", "day", F.col("peak").alias("peak_running"))


def host_busy_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds of task execution per worker host and UTC clock hour."""
    spans = _intervals(spark, folder, ["hostname"]).filter(F.col("hostname").isNotNull())
    sliced = hour_slices(spans, "start_date", "end_date")
    return (
        sliced.groupBy("hostname", "hour")
        .agg(F.sum("overlap_s").alias("busy_seconds"))
        .filter(F.col("busy_seconds") > 0)
    )


HOST_BUSY_HOURS_SQL = (
    "WITH "
    + CURRENT_INSTANCES_CTE
    + """,
spans AS (
  SELECT hostname, epoch_us(start_date) AS s, epoch_us(end_date) AS e FROM current
  WHERE hostname IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND end_date > start_date),
hours AS (
  SELECT hostname, s, e, UNNEST(range((s // 3600000000) * 3600000000, e, 3600000000)) AS h FROM spans)
SELECT hostname, CAST(make_timestamp(h) AS TIMESTAMPTZ) AS hour,
       SUM((LEAST(e, h + 3600000000) - GREATEST(s, h)) / 1e6) AS busy_seconds
FROM hours GROUP BY 1, 2 HAVING SUM((LEAST(e, h + 3600000000) - GREATEST(s, h)) / 1e6) > 0
"""
)


def operator_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per operator class: current instances, DAGs using it, hours of successful execution."""
    cur = _current(spark, folder, ["operator", "state", "duration"])
    success_s = F.when(F.col("state") == "success", F.col("duration"))
    per_dag = cur.groupBy("operator", "dag_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(success_s).alias("_s")
    )
    return per_dag.groupBy("operator").agg(
        F.sum("_n").cast("bigint").alias("instances"),
        F.count(F.lit(1)).alias("dags"),
        (F.coalesce(F.sum("_s"), F.lit(0.0)) / 3600).alias("success_hours"),
    )


OPERATOR_USAGE_SQL = (
    "WITH "
    + CURRENT_INSTANCES_CTE
    + """
SELECT operator, COUNT(*) AS instances, COUNT(DISTINCT dag_id) AS dags,
       COALESCE(SUM(duration) FILTER (WHERE state = 'success'), 0.0) / 3600 AS success_hours
FROM current GROUP BY operator
"""
)


def duration_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Successful instances more than three standard deviations above their task's mean.

    The per-task statistics are one row per task; the join back to the
    instances relies on adaptive execution to split a hot task's rows.
    """
    ok = _successes(spark, folder, [])
    stats = (
        ok.groupBy("dag_id", "task_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("duration").alias("task_mean"),
            F.stddev_samp("duration").alias("task_stddev"),
        )
        .filter(F.col("_n") >= 20)
    )
    return (
        ok.join(stats, ["dag_id", "task_id"])
        .filter(F.col("duration") > F.col("task_mean") + 3 * F.col("task_stddev"))
        .select("dag_id", "task_id", "run_id", "map_index", "duration", "task_mean", "task_stddev")
    )


DURATION_ANOMALIES_SQL = (
    "WITH "
    + CURRENT_INSTANCES_CTE
    + """,
ok AS (SELECT * FROM current WHERE state = 'success' AND duration IS NOT NULL),
st AS (SELECT dag_id, task_id, AVG(duration) AS task_mean, STDDEV_SAMP(duration) AS task_stddev
       FROM ok GROUP BY dag_id, task_id HAVING COUNT(*) >= 20)
SELECT ok.dag_id, ok.task_id, ok.run_id, ok.map_index, ok.duration, st.task_mean, st.task_stddev
FROM ok JOIN st USING (dag_id, task_id) WHERE ok.duration > st.task_mean + 3 * st.task_stddev
"""
)


def slowest_instances_per_task(spark: SparkSession, folder: str, spread: int = 64) -> DataFrame:
    """The three slowest successful instances of every DAG task, ranked 1 to 3.

    Top-3 is decomposable: each task's instances are first split into
    ``spread`` hash buckets and the top 3 of each bucket kept, then the top 3
    of those candidates are ranked.  A hot task is thus handled by up to
    ``spread`` tasks.
    """
    ok = _successes(spark, folder, ["run_id", "map_index"]).select(
        "dag_id", "task_id", "run_id", "map_index", "duration"
    )
    order = [F.desc("duration"), F.asc("run_id"), F.asc("map_index")]
    bucket = F.pmod(F.xxhash64("run_id", "map_index"), F.lit(spread))
    first = ok.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("dag_id", "task_id", "_b").orderBy(*order))
    ).filter(F.col("_r") <= 3)
    final = first.withColumn(
        "rank", F.row_number().over(Window.partitionBy("dag_id", "task_id").orderBy(*order)).cast("int")
    ).filter(F.col("rank") <= 3)
    return final.select("dag_id", "task_id", "rank", "run_id", "map_index", "duration")


SLOWEST_INSTANCES_PER_TASK_SQL = (
    "WITH "
    + CURRENT_INSTANCES_CTE
    + """
SELECT dag_id, task_id, CAST(rank AS INTEGER) AS rank, run_id, map_index, duration FROM (
  SELECT dag_id, task_id, run_id, map_index, duration,
         ROW_NUMBER() OVER (PARTITION BY dag_id, task_id ORDER BY duration DESC, run_id, map_index) AS rank
  FROM current WHERE state = 'success' AND duration IS NOT NULL)
WHERE rank <= 3
"""
)


def cross_dag_task_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Task names used by two or more DAGs, which the task report merges."""
    ti = _instances(spark, folder)
    per_dag = ti.groupBy("task_id", "dag_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_dag.groupBy("task_id")
        .agg(F.count(F.lit(1)).alias("dag_count"), F.sum("_n").cast("bigint").alias("instance_rows"))
        .filter(F.col("dag_count") >= 2)
    )


CROSS_DAG_TASK_COLLISIONS_SQL = """
SELECT task_id, COUNT(DISTINCT dag_id) AS dag_count, COUNT(*) AS instance_rows
FROM task_instance GROUP BY task_id HAVING COUNT(DISTINCT dag_id) >= 2
"""


def unmatched_task_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Task ids present on only one side of the task report's instance-log join."""
    ti = _instances(spark, folder).groupBy("task_id").agg(F.count(F.lit(1)).alias("_ti_rows"))
    logs = (
        table(spark, folder, "audit_log")
        .groupBy(F.coalesce(F.col("task_id"), F.lit("")).alias("task_id"))
        .agg(F.count(F.lit(1)).alias("_log_rows"))
    )
    both = ti.join(logs, "task_id", "full_outer")
    return both.filter(F.col("_ti_rows").isNull() | F.col("_log_rows").isNull()).select(
        F.when(F.col("_log_rows").isNull(), "instances_only").otherwise("logs_only").alias("side"),
        "task_id",
        F.coalesce(F.col("_ti_rows"), F.col("_log_rows")).alias("rows"),
    )


UNMATCHED_TASK_IDS_SQL = """
WITH t AS (SELECT task_id, COUNT(*) AS n FROM task_instance GROUP BY task_id),
     l AS (SELECT COALESCE(task_id, '') AS task_id, COUNT(*) AS n FROM audit_log GROUP BY 1)
SELECT 'instances_only' AS side, t.task_id, t.n AS rows FROM t WHERE t.task_id NOT IN (SELECT task_id FROM l)
UNION ALL
SELECT 'logs_only' AS side, l.task_id, l.n AS rows FROM l WHERE l.task_id NOT IN (SELECT task_id FROM t)
"""


def stratified_sample_task_instances(
    spark: SparkSession, folder: str, fraction: tuple[int, int] = (1, 100), seed: int | None = None
) -> DataFrame:
    """Exactly ceil(fraction * n) random rows from each state's n rows (NULL state included).

    Every row gets a uniform random key; within each stratum the rows with the
    smallest keys are kept.  Strata are ranked over range partitions, so a
    stratum holding most of the table is still spread over many tasks.
    """
    ti = _instances(spark, folder).select("task_id", "dag_id", "run_id", "map_index", "state")
    keyed = ti.withColumn("_key", F.rand(seed))
    ranked = group_sizes_and_ranks(keyed, ["state"], ["_key"], "_r", "_n")
    num, den = fraction
    quota = F.floor((F.col("_n") * num + (den - 1)) / den)
    return ranked.filter(F.col("_r") <= quota).select("task_id", "dag_id", "run_id", "map_index", "state")


#: When the snapshot was taken: tasks still running are counted up to then.
SNAPSHOT_TIME = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def pool_slot_usage(spark: SparkSession, folder: str, snapshot_time: dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """Slots that running task instances occupy in each pool and clock hour, against the pool's size.

    The peak is the most at any instant of the hour, the mean is taken over the whole hour.
    """
    cur = _current(spark, folder, ["state", "start_date", "end_date", "pool", "pool_slots"])
    until = F.coalesce("end_date", F.when(F.col("state") == "running", F.lit(snapshot_time)))
    held = cur.select("pool", "pool_slots", "start_date", until.alias("until")).where("until > start_date")
    peaks = peak_overlap(held, "pool", "start_date", "until", HOUR_US, weight="pool_slots")
    slices = hour_slices(held, "start_date", "until")
    mean = F.sum(F.col("pool_slots") * F.col("overlap_s")) / 3600
    means = slices.groupBy("pool", F.col("hour").alias("slot")).agg(mean.alias("mean_slots"))
    sizes = table(spark, folder, "slot_pools").select("pool", F.col("slots").alias("pool_size"))
    return peaks.join(means, ["pool", "slot"]).join(sizes, "pool", "left").select(
        "pool",
        F.col("slot").alias("hour"),
        F.col("peak").alias("peak_slots"),
        "mean_slots",
        "pool_size",
        F.when(F.col("pool_size") > 0, F.col("mean_slots") / F.col("pool_size")).alias("mean_share"),
    )


POOL_SLOT_USAGE_SQL = (
    "WITH "
    + CURRENT_INSTANCES_CTE
    + """,
held AS (
  SELECT pool, pool_slots, start_date AS s,
         COALESCE(end_date, CASE WHEN state = 'running' THEN TIMESTAMPTZ '2024-04-01 00:00:00+00' END) AS e
  FROM current),
hours AS (
  SELECT *, UNNEST(generate_series(date_trunc('hour', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour
  FROM held WHERE e > s),
cut AS (SELECT pool, hour, pool_slots, GREATEST(s, hour) AS s, LEAST(e, hour + INTERVAL 1 HOUR) AS e FROM hours),
steps AS (
  SELECT pool, hour, SUM(change) OVER (PARTITION BY pool, hour ORDER BY moment) AS held
  FROM (SELECT pool, hour, moment, SUM(change) AS change FROM (
          SELECT pool, hour, s AS moment, pool_slots AS change FROM cut UNION ALL SELECT pool, hour, e, -pool_slots FROM cut)
        GROUP BY pool, hour, moment))
SELECT c.pool, c.hour, CAST(p.peak AS BIGINT) AS peak_slots, c.mean_slots, z.slots AS pool_size,
       CASE WHEN z.slots > 0 THEN c.mean_slots / z.slots END AS mean_share
FROM (SELECT pool, hour, SUM(pool_slots * (epoch_us(e) - epoch_us(s))) / 3.6e9 AS mean_slots FROM cut GROUP BY 1, 2) AS c
JOIN (SELECT pool, hour, MAX(held) AS peak FROM steps GROUP BY 1, 2) AS p ON c.pool = p.pool AND c.hour = p.hour
LEFT JOIN slot_pools AS z ON c.pool = z.pool
"""
)


def failure_response_time(spark: SparkSession, folder: str) -> DataFrame:
    """For every failed task instance the first action a person took on it afterwards, and the seconds until then."""
    failed = _current(spark, folder, ["state", "end_date"]).where("state = 'failed' AND end_date IS NOT NULL")
    runs = table(spark, folder, "dag_runs").select("dag_id", "run_id", "execution_date")
    failed = failed.join(runs, ["dag_id", "run_id"], "left")
    keys = ["dag_id", "task_id", "map_index", "execution_date"]
    actions = table(spark, folder, "audit_log").where(is_person_action()).select(*keys, "dttm", "id", "event", "owner")
    found = next_match(failed, actions, keys, "end_date", "dttm", "id")
    return found.select(
        *INSTANCE_KEY,
        F.col("match.event").alias("event"),
        F.col("match.owner").alias("owner"),
        seconds_between(F.col("match.dttm"), F.col("end_date")).alias("response_s"),
    )


FAILURE_RESPONSE_TIME_SQL = (
    "WITH "
    + CURRENT_INSTANCES_CTE
    + """
SELECT c.dag_id, c.task_id, c.run_id, c.map_index, a.event, a.owner,
       (epoch_us(a.dttm) - epoch_us(c.end_date)) / 1e6 AS response_s
FROM current AS c
LEFT JOIN dag_runs AS r ON r.dag_id = c.dag_id AND r.run_id = c.run_id
LEFT JOIN audit_log AS a
  ON a.dag_id = c.dag_id AND a.task_id = c.task_id AND a.map_index = c.map_index
 AND a.execution_date = r.execution_date AND a.dttm >= c.end_date
 AND COALESCE(a.event, '') NOT IN ('running', 'success', 'failed', 'up_for_retry', 'up_for_reschedule', 'skipped', 'queued')
WHERE c.state = 'failed' AND c.end_date IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY c.dag_id, c.task_id, c.run_id, c.map_index ORDER BY a.dttm, a.id) = 1
"""
)


def _attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Every attempt: the failed ones, and the current instance if it has not failed.  ``fail_id`` is NULL for the latter."""
    span = ["start_date", "end_date"]
    failed = table(spark, folder, "task_fail").select(*INSTANCE_KEY, F.lit("failed").alias("outcome"), *span, F.col("id").alias("fail_id"))
    latest = _current(spark, folder, ["state", *span]).where("state IN ('success', 'running')")
    latest = latest.select(*INSTANCE_KEY, F.col("state").alias("outcome"), *span, F.lit(None).cast("bigint").alias("fail_id"))
    return failed.unionByName(latest)


def task_attempt_history(spark: SparkSession, folder: str) -> DataFrame:
    """All attempts of every task instance, numbered from 1.

    Failed attempts come first, by their start, then the current one.
    """
    order = [F.col("fail_id").isNull(), F.col("start_date").asc_nulls_first(), "fail_id"]
    numbered = rank_within_groups(_attempts(spark, folder), INSTANCE_KEY, order, "attempt")
    return numbered.select(*INSTANCE_KEY, F.col("attempt").cast("int").alias("attempt"), "outcome", "start_date", "end_date")


_ATTEMPTS_CTE = (
    CURRENT_INSTANCES_CTE
    + """,
attempts AS (
  SELECT dag_id, task_id, run_id, map_index, 'failed' AS outcome, start_date, end_date, id AS fail_id FROM task_fail
  UNION ALL
  SELECT dag_id, task_id, run_id, map_index, state, start_date, end_date, NULL FROM current
  WHERE state IN ('success', 'running'))
"""
)

TASK_ATTEMPT_HISTORY_SQL = (
    "WITH "
    + _ATTEMPTS_CTE
    + """
SELECT dag_id, task_id, run_id, map_index,
       ROW_NUMBER() OVER (PARTITION BY dag_id, task_id, run_id, map_index
                          ORDER BY fail_id IS NULL, start_date NULLS FIRST, fail_id) AS attempt,
       outcome, start_date, end_date
FROM attempts
"""
)


def task_retry_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per DAG task, how many failed attempts were tried again, and the seconds until the next one started."""
    attempts = _attempts(spark, folder)
    failed = attempts.where("outcome = 'failed'").select(
        *INSTANCE_KEY, "end_date", (F.col("end_date") + F.expr("INTERVAL 1 MICROSECOND")).alias("after")
    )
    starts = attempts.select(*INSTANCE_KEY, "start_date", F.coalesce("fail_id", F.lit(0)).alias("tie"))
    retried = next_match(failed, starts, INSTANCE_KEY, "after", "start_date", "tie")
    delay = seconds_between(F.col("match.start_date"), F.col("end_date"))
    return retried.groupBy("dag_id", "task_id").agg(
        F.count("*").alias("failed_attempts"),
        F.count("match").alias("retried"),
        F.avg(delay).alias("mean_delay_s"),
        F.max(delay).alias("max_delay_s"),
    )


TASK_RETRY_DELAY_SQL = (
    "WITH "
    + _ATTEMPTS_CTE
    + """,
delays AS (
  SELECT f.dag_id, f.task_id,
         (SELECT MIN(epoch_us(a.start_date)) FROM attempts AS a
          WHERE a.dag_id = f.dag_id AND a.task_id = f.task_id AND a.run_id = f.run_id AND a.map_index = f.map_index
            AND a.start_date > f.end_date) - epoch_us(f.end_date) AS delay
  FROM task_fail AS f)
SELECT dag_id, task_id, COUNT(*) AS failed_attempts, COUNT(delay) AS retried, AVG(delay) / 1e6 AS mean_delay_s,
       MAX(delay) / 1e6 AS max_delay_s
FROM delays GROUP BY dag_id, task_id
"""
)


def worker_time_per_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds of task execution per DAG owner and month, and how many of them went into failed attempts.

    The time of a DAG with several owners is shared equally; that of one without goes to NULL.
    """
    done = _attempts(spark, folder).where("outcome != 'running' AND end_date > start_date")
    length = F.unix_micros("end_date") - F.unix_micros("start_date")
    used = done.groupBy("dag_id", month_key(F.col("start_date")).alias("month")).agg(
        F.sum(length).alias("busy"), F.sum(F.when(F.col("outcome") == "failed", length).otherwise(0)).alias("failed")
    )
    names = F.array_distinct(F.filter(F.transform(F.split("owners", ","), lambda name: F.trim(name)), lambda name: name != ""))
    owners = table(spark, folder, "dag_catalog").select("dag_id", names.alias("names"))
    shared = used.join(owners, "dag_id", "left").withColumn("share", 1e6 * F.greatest(F.coalesce(F.size("names"), F.lit(1)), F.lit(1)))
    return shared.select("month", "busy", "failed", "share", F.explode_outer("names").alias("owner")).groupBy("owner", "month").agg(
        F.sum(F.col("busy") / F.col("share")).alias("busy_s"), F.sum(F.col("failed") / F.col("share")).alias("failed_s")
    )


WORKER_TIME_PER_OWNER_SQL = (
    "WITH "
    + _ATTEMPTS_CTE
    + """,
owners AS (
  SELECT dag_id, list_distinct(list_filter(list_transform(string_split(owners, ','), lambda o: trim(o, ' ')), lambda o: o != '')) AS names
  FROM dag_catalog),
used AS (
  SELECT a.outcome, year(start_date) * 100 + month(start_date) AS month, (epoch_us(end_date) - epoch_us(start_date)) / 1e6 AS s,
         CASE WHEN len(o.names) > 0 THEN o.names ELSE [NULL] END AS names
  FROM attempts AS a LEFT JOIN owners AS o ON o.dag_id = a.dag_id WHERE outcome <> 'running' AND end_date > start_date)
SELECT owner, month, SUM(s / n) AS busy_s, SUM(CASE WHEN outcome = 'failed' THEN s / n ELSE 0 END) AS failed_s
FROM (SELECT outcome, month, s, len(names) AS n, UNNEST(names) AS owner FROM used) GROUP BY owner, month
"""
)
