"""Analytics over DAG runs and the DAG catalog: outcomes, lateness, gaps, trends.

A finished run has state ``success`` or ``failed``.  Durations and delays are
differences of timestamps in seconds with microsecond precision.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.functions.columns import month_key, seconds_between
from runlens.operators.intervals import peak_overlap_per_day, regular_grid, uncovered_time
from runlens.operators.ordered import group_sizes_and_ranks, nearest_rank_values, with_extreme_before
from runlens.session import use_utc
from runlens.sources.snapshots import table

FINISHED = ("success", "failed")


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return table(spark, folder, "dag_runs")


def dag_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per DAG: run counts by outcome, median finished-run duration, latest logical date."""
    runs = _runs(spark, folder)
    counts = runs.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("state") == "success").alias("success"),
        F.count_if(F.col("state") == "failed").alias("failed"),
        F.count_if(~F.coalesce(F.col("state").isin(*FINISHED), F.lit(False))).alias("unfinished"),
        F.max("execution_date").alias("last_execution_date"),
    )
    finished = runs.filter(
        F.col("state").isin(*FINISHED) & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    ).select("dag_id", seconds_between(F.col("end_date"), F.col("start_date")).alias("duration_s"))
    medians = nearest_rank_values(finished, ["dag_id"], "duration_s", {"median_duration_s": (1, 2)})
    return counts.join(medians.select("dag_id", "median_duration_s"), "dag_id", "left").select(
        "dag_id", "runs", "success", "failed", "unfinished", "median_duration_s", "last_execution_date"
    )


DAG_RUN_SUMMARY_SQL = """
WITH finished AS (
  SELECT dag_id, (epoch_us(end_date) - epoch_us(start_date)) / 1e6 AS d,
         ROW_NUMBER() OVER (PARTITION BY dag_id ORDER BY (epoch_us(end_date) - epoch_us(start_date))) AS r,
         COUNT(*) OVER (PARTITION BY dag_id) AS n
  FROM dag_runs
  WHERE state IN ('success', 'failed') AND start_date IS NOT NULL AND end_date IS NOT NULL),
medians AS (SELECT dag_id, d AS median_duration_s FROM finished WHERE r = (n + 1) // 2)
SELECT r.dag_id, COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE state = 'success') AS success,
       COUNT(*) FILTER (WHERE state = 'failed') AS failed,
       COUNT(*) FILTER (WHERE state IS NULL OR state NOT IN ('success', 'failed')) AS unfinished,
       ANY_VALUE(m.median_duration_s) AS median_duration_s,
       MAX(execution_date) AS last_execution_date
FROM dag_runs r LEFT JOIN medians m ON r.dag_id = m.dag_id
GROUP BY r.dag_id
"""


def scheduling_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How late scheduled runs start after their data interval closes, per DAG."""
    runs = _runs(spark, folder).filter(
        (F.col("run_type") == "scheduled")
        & F.col("start_date").isNotNull()
        & F.col("data_interval_end").isNotNull()
    )
    delay = seconds_between(F.col("start_date"), F.col("data_interval_end"))
    return runs.withColumn("_delay", delay).groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("_delay").alias("mean_delay_s"),
        F.max("_delay").alias("max_delay_s"),
        F.count_if(F.col("_delay") > 600).alias("late_runs"),
    )


SCHEDULING_DELAY_SQL = """
SELECT dag_id, COUNT(*) AS runs, AVG(delay) AS mean_delay_s, MAX(delay) AS max_delay_s,
       COUNT(*) FILTER (WHERE delay > 600) AS late_runs
FROM (SELECT dag_id, (epoch_us(start_date) - epoch_us(data_interval_end)) / 1e6 AS delay
      FROM dag_runs
      WHERE run_type = 'scheduled' AND start_date IS NOT NULL AND data_interval_end IS NOT NULL)
GROUP BY dag_id
"""


def missing_scheduled_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled intervals with no run, between a DAG's first and last scheduled run.

    Only DAGs whose scheduled runs all have one positive interval length are
    considered.  The expected grid is generated in chunks spread over tasks
    and compared with the actual interval starts by an anti-join.
    """
    runs = _runs(spark, folder).filter(
        (F.col("run_type") == "scheduled")
        & F.col("data_interval_start").isNotNull()
        & F.col("data_interval_end").isNotNull()
    )
    starts = runs.select(
        "dag_id",
        F.unix_micros("data_interval_start").alias("_s"),
        (F.unix_micros("data_interval_end") - F.unix_micros("data_interval_start")).alias("_len"),
    )
    shape = starts.groupBy("dag_id").agg(
        F.min("_s").alias("_s0"), F.max("_s").alias("_s1"),
        F.min("_len").alias("_lmin"), F.max("_len").alias("_lmax"),
        F.count(F.lit(1)).alias("_n"),
    ).filter((F.col("_lmin") == F.col("_lmax")) & (F.col("_lmin") > 0) & (F.col("_n") >= 2))
    grid = regular_grid(shape, ["dag_id"], "_s0", "_s1", "_lmin", "_s")
    present = starts.select("dag_id", "_s").distinct()
    return grid.join(present, ["dag_id", "_s"], "left_anti").select(
        "dag_id", F.timestamp_micros("_s").alias("missing_interval_start")
    )


MISSING_SCHEDULED_RUNS_SQL = """
WITH s AS (
  SELECT dag_id, epoch_us(data_interval_start) AS st,
         epoch_us(data_interval_end) - epoch_us(data_interval_start) AS len
  FROM dag_runs
  WHERE run_type = 'scheduled' AND data_interval_start IS NOT NULL AND data_interval_end IS NOT NULL),
shape AS (
  SELECT dag_id, MIN(st) AS s0, MAX(st) AS s1, MIN(len) AS l FROM s GROUP BY dag_id
  HAVING MIN(len) = MAX(len) AND MIN(len) > 0 AND COUNT(*) >= 2),
grid AS (SELECT dag_id, UNNEST(range(s0, s1 + 1, l)) AS st FROM shape)
SELECT g.dag_id, make_timestamp(g.st) AS missing_interval_start
FROM grid g WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.dag_id = g.dag_id AND s.st = g.st)
"""


def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per DAG, the longest run of consecutive failed runs (earliest among equals).

    Islands of failures are found by the difference of two row numbers (over
    all finished runs of the DAG, and over its failed runs); both are computed
    over range partitions, so a DAG with a huge history is not one task.
    """
    runs = _runs(spark, folder).filter(F.col("state").isin(*FINISHED))
    base = runs.select("dag_id", "execution_date", "state")
    overall = group_sizes_and_ranks(base, ["dag_id"], ["execution_date"], "_r_all", "_n_all")
    failed = overall.filter(F.col("state") == "failed")
    within = group_sizes_and_ranks(failed, ["dag_id"], ["execution_date"], "_r_failed", "_n_failed")
    islands = within.groupBy("dag_id", (F.col("_r_all") - F.col("_r_failed")).alias("_island")).agg(
        F.count(F.lit(1)).alias("_len"),
        F.min("execution_date").alias("_start"),
        F.max("execution_date").alias("_end"),
    )
    best = F.min_by(F.struct("_len", "_start", "_end"), F.struct(-F.col("_len"), F.col("_start")))
    return islands.groupBy("dag_id").agg(best.alias("_b")).select(
        "dag_id",
        F.col("_b._len").cast("bigint").alias("longest_streak"),
        F.col("_b._start").alias("streak_start"),
        F.col("_b._end").alias("streak_end"),
    )


FAILURE_STREAKS_SQL = """
WITH r AS (
  SELECT dag_id, execution_date, state,
         ROW_NUMBER() OVER (PARTITION BY dag_id ORDER BY execution_date)
         - ROW_NUMBER() OVER (PARTITION BY dag_id, state ORDER BY execution_date) AS island
  FROM dag_runs WHERE state IN ('success', 'failed')),
s AS (
  SELECT dag_id, island, COUNT(*) AS len, MIN(execution_date) AS st, MAX(execution_date) AS en
  FROM r WHERE state = 'failed' GROUP BY dag_id, island)
SELECT dag_id, len AS longest_streak, st AS streak_start, en AS streak_end FROM s
QUALIFY ROW_NUMBER() OVER (PARTITION BY dag_id ORDER BY len DESC, st) = 1
"""


def time_to_recover(spark: SparkSession, folder: str) -> DataFrame:
    """For every failed run, the next successful run of the DAG and the time to it.

    Runs are sorted from late to early, so a failed run takes the earliest success among the rows
    before it.  The sorted rows are spread over tasks by range, so one DAG with most of the runs
    is not one task.  At equal logical dates failed runs come first, since a success of the same
    date is not a later one.
    """
    ok = F.col("state") == "success"
    success = F.when(ok & F.col("execution_date").isNotNull(), F.struct("execution_date", "run_id", "end_date"))
    runs = _runs(spark, folder).filter(F.col("state").isin(*FINISHED)).select(
        "dag_id", "run_id", "execution_date", "end_date", ok.alias("_ok"), success.alias("_success")
    )
    order = [F.col("execution_date").desc_nulls_first(), "_ok"]
    failed = with_extreme_before(runs, ["dag_id"], order, "_success", "_recovery", least=True).filter(~F.col("_ok"))
    return failed.select(
        "dag_id",
        "run_id",
        F.col("_recovery.run_id").alias("recovered_by_run_id"),
        seconds_between(F.col("_recovery.end_date"), F.col("end_date")).alias("recovery_s"),
    )


TIME_TO_RECOVER_SQL = """
SELECT f.dag_id, f.run_id, s.run_id AS recovered_by_run_id,
       (epoch_us(s.end_date) - epoch_us(f.end_date)) / 1e6 AS recovery_s
FROM (SELECT * FROM dag_runs WHERE state = 'failed') f
LEFT JOIN LATERAL (
  SELECT run_id, end_date FROM dag_runs s
  WHERE s.dag_id = f.dag_id AND s.state = 'success' AND s.execution_date > f.execution_date
  ORDER BY s.execution_date LIMIT 1) s ON TRUE
"""


def run_states_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly run counts per run type, one column per run state."""
    runs = _runs(spark, folder)
    named = ("success", "failed", "running", "queued")
    return runs.groupBy(month_key(F.col("execution_date")).alias("month"), "run_type").agg(
        F.count(F.lit(1)).alias("runs"),
        *[F.count_if(F.col("state") == s).alias(s) for s in named],
        F.count_if(~F.coalesce(F.col("state").isin(*named), F.lit(False))).alias("other"),
    )


RUN_STATES_BY_MONTH_SQL = """
SELECT CAST(year(execution_date) * 100 + month(execution_date) AS INTEGER) AS month, run_type,
       COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE state = 'success') AS success,
       COUNT(*) FILTER (WHERE state = 'failed') AS failed,
       COUNT(*) FILTER (WHERE state = 'running') AS running,
       COUNT(*) FILTER (WHERE state = 'queued') AS queued,
       COUNT(*) FILTER (WHERE state IS NULL OR state NOT IN ('success', 'failed', 'running', 'queued'))
         AS other
FROM dag_runs GROUP BY 1, 2
"""


def manual_run_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each DAG's runs triggered from outside the scheduler."""
    runs = _runs(spark, folder)
    return runs.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.coalesce(F.col("external_trigger"), F.lit(False))).alias("external_runs"),
    ).withColumn("external_share", F.col("external_runs") / F.col("runs"))


MANUAL_RUN_SHARE_SQL = """
SELECT dag_id, COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE COALESCE(external_trigger, FALSE)) AS external_runs,
       COUNT(*) FILTER (WHERE COALESCE(external_trigger, FALSE)) / COUNT(*) AS external_share
FROM dag_runs GROUP BY dag_id
"""


def cumulative_runs_per_dag(spark: SparkSession, folder: str) -> DataFrame:
    """Daily run counts per DAG with a running total (over the daily counts)."""
    runs = _runs(spark, folder)
    daily = runs.groupBy("dag_id", F.to_date("execution_date").alias("day")).agg(
        F.count(F.lit(1)).alias("runs")
    )
    w = Window.partitionBy("dag_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_runs", F.sum("runs").over(w).cast("bigint"))


CUMULATIVE_RUNS_PER_DAG_SQL = """
SELECT dag_id, day, runs,
       CAST(SUM(runs) OVER (PARTITION BY dag_id ORDER BY day) AS BIGINT) AS cumulative_runs
FROM (SELECT dag_id, CAST(execution_date AS DATE) AS day, COUNT(*) AS runs FROM dag_runs GROUP BY 1, 2)
"""


def run_duration_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean finished-run duration per DAG and month, against the previous month."""
    runs = _runs(spark, folder).filter(
        F.col("state").isin(*FINISHED) & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    )
    monthly = runs.groupBy("dag_id", month_key(F.col("execution_date")).alias("month")).agg(
        F.avg(seconds_between(F.col("end_date"), F.col("start_date"))).alias("mean_s")
    )
    m = F.col("month")
    # Each month's mean moves to the following month, where it is the previous mean.
    prior = monthly.select(
        "dag_id",
        F.when(m % 100 == 12, m + 89).otherwise(m + 1).alias("month"),
        F.col("mean_s").alias("prev_mean_s"),
    )
    joined = monthly.join(prior, ["dag_id", "month"], "left")
    ratio = F.when(F.col("prev_mean_s") != 0, F.col("mean_s") / F.col("prev_mean_s") - 1)
    return joined.select("dag_id", "month", "mean_s", "prev_mean_s", ratio.alias("change_ratio"))


RUN_DURATION_TREND_SQL = """
WITH m AS (
  SELECT dag_id, CAST(year(execution_date) * 100 + month(execution_date) AS INTEGER) AS month,
         AVG((epoch_us(end_date) - epoch_us(start_date)) / 1e6) AS mean_s
  FROM dag_runs
  WHERE state IN ('success', 'failed') AND start_date IS NOT NULL AND end_date IS NOT NULL
  GROUP BY 1, 2)
SELECT a.dag_id, a.month, a.mean_s, b.mean_s AS prev_mean_s,
       CASE WHEN b.mean_s <> 0 THEN a.mean_s / b.mean_s - 1 END AS change_ratio
FROM m a LEFT JOIN m b ON a.dag_id = b.dag_id
  AND b.month = CASE WHEN a.month % 100 = 1 THEN a.month - 89 ELSE a.month - 1 END
"""


def sla_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Finished runs that completed over an hour after their data interval closed."""
    runs = _runs(spark, folder).filter(
        F.col("state").isin(*FINISHED) & F.col("end_date").isNotNull() & F.col("data_interval_end").isNotNull()
    )
    lateness = seconds_between(F.col("end_date"), F.col("data_interval_end"))
    return runs.select("dag_id", "run_id", "run_type", lateness.alias("lateness_s")).filter(
        F.col("lateness_s") > 3600
    )


SLA_MISSES_SQL = """
SELECT dag_id, run_id, run_type, (epoch_us(end_date) - epoch_us(data_interval_end)) / 1e6 AS lateness_s
FROM dag_runs
WHERE state IN ('success', 'failed') AND end_date IS NOT NULL AND data_interval_end IS NOT NULL
  AND epoch_us(end_date) - epoch_us(data_interval_end) > 3600000000
"""


# --- catalog ----------------------------------------------------------------

RECENT_PAUSED_RUNS_QUERY = """
SELECT c.dag_id, COUNT(*) AS recent_runs, MAX(r.execution_date) AS last_execution_date
FROM {catalog} AS c
JOIN {runs} AS r ON r.dag_id = c.dag_id
WHERE c.is_paused
  AND r.execution_date >= (SELECT max(execution_date) FROM {runs}) - INTERVAL 7 DAYS
GROUP BY c.dag_id
"""


def paused_dags_with_recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Paused DAGs with runs in the snapshot's last seven days.

    The snapshot's latest logical date is a scalar subquery, evaluated once
    and used as a filter; no cross join.
    """
    use_utc(spark)
    return spark.sql(
        RECENT_PAUSED_RUNS_QUERY,
        catalog=table(spark, folder, "dag_catalog"),
        runs=table(spark, folder, "dag_runs"),
    )


PAUSED_DAGS_WITH_RECENT_RUNS_SQL = """
SELECT c.dag_id, COUNT(*) AS recent_runs, MAX(r.execution_date) AS last_execution_date
FROM dag_catalog c JOIN dag_runs r ON r.dag_id = c.dag_id
WHERE c.is_paused
  AND r.execution_date >= (SELECT MAX(execution_date) FROM dag_runs) - INTERVAL 7 DAY
GROUP BY c.dag_id
"""


def dag_owner_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per owner named in the catalog: DAGs owned, active ones, and active paused ones."""
    use_utc(spark)
    catalog = table(spark, folder, "dag_catalog")
    named = catalog.select(
        "dag_id", "is_active", "is_paused", F.explode(F.split("owners", ",")).alias("_piece")
    ).withColumn("owner", F.trim("_piece")).filter(F.col("owner") != "")
    per_dag = named.groupBy("dag_id", "owner").agg(
        F.max(F.coalesce(F.col("is_active"), F.lit(False))).alias("_active"),
        F.max(F.coalesce(F.col("is_active"), F.lit(False)) & F.coalesce(F.col("is_paused"), F.lit(False))).alias(
            "_paused_active"
        ),
    )
    return per_dag.groupBy("owner").agg(
        F.count(F.lit(1)).alias("dags"),
        F.count_if("_active").alias("active_dags"),
        F.count_if("_paused_active").alias("paused_active_dags"),
    )


DAG_OWNER_SUMMARY_SQL = """
WITH named AS (
  SELECT DISTINCT dag_id, trim(o, ' ') AS owner, COALESCE(is_active, FALSE) AS active,
         COALESCE(is_active, FALSE) AND COALESCE(is_paused, FALSE) AS paused_active
  FROM dag_catalog, UNNEST(string_split(owners, ',')) AS t(o)
  WHERE owners IS NOT NULL)
SELECT owner, COUNT(DISTINCT dag_id) AS dags,
       COUNT(DISTINCT dag_id) FILTER (WHERE active) AS active_dags,
       COUNT(DISTINCT dag_id) FILTER (WHERE paused_active) AS paused_active_dags
FROM named WHERE owner <> '' GROUP BY owner
"""


def dag_tag_usage(spark: SparkSession, folder: str) -> DataFrame:
    """How many DAGs carry each tag."""
    use_utc(spark)
    catalog = table(spark, folder, "dag_catalog")
    tags = catalog.select("dag_id", F.explode(F.array_distinct("tags")).alias("tag")).filter(
        F.col("tag").isNotNull()
    )
    return tags.groupBy("tag").agg(F.count_distinct("dag_id").alias("dags"))


DAG_TAG_USAGE_SQL = """
SELECT tag, COUNT(DISTINCT dag_id) AS dags
FROM (SELECT dag_id, UNNEST(tags) AS tag FROM dag_catalog) WHERE tag IS NOT NULL GROUP BY tag
"""


def run_idle_time(spark: SparkSession, folder: str) -> DataFrame:
    """For every finished run, how long some task was executing and how long none was, in seconds.

    Failed attempts count as executions too, also those that were tried again later.
    """
    use_utc(spark)
    runs = table(spark, folder, "dag_runs").where("state IN ('success', 'failed') AND end_date > start_date")
    span = ["dag_id", "run_id", "start_date", "end_date"]
    executions = table(spark, folder, "task_instance").select(*span).unionByName(table(spark, folder, "task_fail").select(*span))
    idle = uncovered_time(runs.select(*span), executions, ["dag_id", "run_id"], "start_date", "end_date")
    seconds = {
        "run_s": F.col("length"),
        "busy_s": F.col("length") - F.col("uncovered"),
        "idle_s": F.col("uncovered"),
        "longest_idle_s": F.col("longest_gap"),
    }
    return idle.select("dag_id", "run_id", *[(value / F.lit(1_000_000.0)).alias(name) for name, value in seconds.items()])


RUN_IDLE_TIME_SQL = """
WITH runs AS (
  SELECT dag_id, run_id, epoch_us(start_date) AS a, epoch_us(end_date) AS b FROM dag_runs
  WHERE state IN ('success', 'failed') AND end_date > start_date),
parts AS (
  SELECT dag_id, run_id, a, b, GREATEST(a, epoch_us(start_date)) AS s, LEAST(b, epoch_us(end_date)) AS e
  FROM runs JOIN (SELECT dag_id, run_id, start_date, end_date FROM task_instance
                  UNION ALL SELECT dag_id, run_id, start_date, end_date FROM task_fail) USING (dag_id, run_id)
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL),
gaps AS (
  SELECT dag_id, run_id, a, b, GREATEST(0, s - COALESCE(MAX(e) OVER (
           PARTITION BY dag_id, run_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), a)) AS gap
  FROM (SELECT * FROM parts WHERE e > s UNION ALL SELECT dag_id, run_id, a, b, b, b FROM runs))
SELECT dag_id, run_id, (b - a) / 1e6 AS run_s, (b - a - SUM(gap)) / 1e6 AS busy_s, SUM(gap) / 1e6 AS idle_s,
       MAX(gap) / 1e6 AS longest_idle_s
FROM gaps GROUP BY dag_id, run_id, a, b
"""


#: When the snapshot was taken: runs still running are counted up to then.
SNAPSHOT_TIME = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def run_concurrency_per_dag(spark: SparkSession, folder: str, snapshot_time: dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """The most runs of each DAG active at once on each day, against the number that the DAG allows."""
    until = F.coalesce("end_date", F.when(F.col("state") == "running", F.lit(snapshot_time)))
    active = _runs(spark, folder).select("dag_id", "start_date", until.alias("until")).where("until > start_date")
    peaks = peak_overlap_per_day(active, "dag_id", "start_date", "until")
    allowed = table(spark, folder, "dag_catalog").select("dag_id", "max_active_runs")
    return peaks.join(allowed, "dag_id", "left").select(
        "dag_id", "day", F.col("peak").alias("peak_runs"), "max_active_runs", (F.col("peak") >= F.col("max_active_runs")).alias("at_limit")
    )


RUN_CONCURRENCY_PER_DAG_SQL = """
WITH active AS (
  SELECT dag_id, start_date AS s,
         COALESCE(end_date, CASE WHEN state = 'running' THEN TIMESTAMPTZ '2024-04-01 00:00:00+00' END) AS e
  FROM dag_runs),
days AS (
  SELECT dag_id, s, e, UNNEST(generate_series(date_trunc('day', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
  FROM active WHERE e > s),
moments AS (SELECT DISTINCT dag_id, day, GREATEST(s, day) AS moment FROM days),
counted AS (
  SELECT m.dag_id, m.day, m.moment, COUNT(*) AS open
  FROM moments AS m JOIN active AS a ON a.dag_id = m.dag_id AND a.s <= m.moment AND a.e > m.moment GROUP BY 1, 2, 3)
SELECT c.dag_id, CAST(c.day AS DATE) AS day, MAX(c.open) AS peak_runs, ANY_VALUE(d.max_active_runs) AS max_active_runs,
       MAX(c.open) >= ANY_VALUE(d.max_active_runs) AS at_limit
FROM counted AS c LEFT JOIN dag_catalog AS d ON d.dag_id = c.dag_id GROUP BY 1, 2
"""
