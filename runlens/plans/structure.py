"""Analytics over DAG structure: dependency edges, depth, reachability, critical paths.

The structure of a DAG is read from its serialized definition (``dag.tasks``
with ``task_id`` and ``downstream_task_ids``).  Layering and reachability run
per DAG definition (see :mod:`runlens.operators.graph`); work that grows with
run history, such as per-run critical paths, runs as Spark joins and
aggregations over all runs at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.operators.graph import (
    defined_edges,
    defined_tasks,
    listed_edges,
    longest_path_depth,
    reachable_pairs,
)
from runlens.operators.instances import current_instances
from runlens.operators.ordered import nearest_rank_values
from runlens.plans.audit import LIFECYCLE_EVENTS
from runlens.session import use_utc
from runlens.sources.snapshots import table


def _serialized(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return table(spark, folder, "serialized_dag").select("dag_id", "data")


def dag_task_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Every dependency edge listed in the DAG definitions, once."""
    return listed_edges(_serialized(spark, folder))


DAG_TASK_EDGES_SQL = """
SELECT DISTINCT dag_id, t.task_id AS upstream_task_id, d AS downstream_task_id
FROM (SELECT dag_id,
             UNNEST(json_transform(data, '{"dag": {"tasks": [{"task_id": "VARCHAR",
                    "downstream_task_ids": ["VARCHAR"]}]}}').dag.tasks) AS t
      FROM serialized_dag WHERE json_valid(data)),
     UNNEST(t.downstream_task_ids) AS u(d)
WHERE t.task_id IS NOT NULL AND d IS NOT NULL
"""


# DuckDB: the defined tasks and their listed downstream ids, shared by the expected-rows SQL below.
DEFINED_TASKS_CTE = """
listed AS (
  SELECT dag_id, UNNEST(json_transform(data, '{"dag": {"tasks": [{"task_id": "VARCHAR",
         "downstream_task_ids": ["VARCHAR"]}]}}').dag.tasks) AS t
  FROM serialized_dag WHERE json_valid(data)),
defined AS (SELECT DISTINCT dag_id, t.task_id FROM listed WHERE t.task_id IS NOT NULL)
"""

# Expected rows, as DuckDB SQL, for dag_definition_drift.
DAG_DEFINITION_DRIFT_SQL = (
    "WITH "
    + DEFINED_TASKS_CTE
    + """,
ran AS (SELECT DISTINCT dag_id, task_id FROM task_instance),
shared AS (SELECT dag_id FROM serialized_dag INTERSECT SELECT dag_id FROM ran)
SELECT r.dag_id, r.task_id, 'run_not_defined' AS side FROM ran r JOIN shared USING (dag_id)
WHERE NOT EXISTS (SELECT 1 FROM defined d WHERE d.dag_id = r.dag_id AND d.task_id = r.task_id)
UNION ALL
SELECT d.dag_id, d.task_id, 'defined_not_run' FROM defined d JOIN shared USING (dag_id)
WHERE NOT EXISTS (SELECT 1 FROM ran r WHERE r.dag_id = d.dag_id AND r.task_id = d.task_id)
"""
)

# Expected rows, as DuckDB SQL, for transitive_downstream_counts, as a recursive reachability query.
TRANSITIVE_DOWNSTREAM_COUNTS_SQL = (
    "WITH RECURSIVE "
    + DEFINED_TASKS_CTE
    + """,
edges AS (
  SELECT DISTINCT l.dag_id, l.t.task_id AS u, d.x AS d
  FROM listed l, UNNEST(l.t.downstream_task_ids) AS d(x)
  WHERE (l.dag_id, l.t.task_id) IN (SELECT (dag_id, task_id) FROM defined)
    AND (l.dag_id, d.x) IN (SELECT (dag_id, task_id) FROM defined)),
reach(dag_id, u, d) AS (
  SELECT dag_id, u, d FROM edges
  UNION
  SELECT r.dag_id, r.u, e.d FROM reach r JOIN edges e ON e.dag_id = r.dag_id AND e.u = r.d)
SELECT t.dag_id, t.task_id, COUNT(DISTINCT r.d) FILTER (WHERE r.d <> t.task_id) AS descendants
FROM defined t LEFT JOIN reach r ON r.dag_id = t.dag_id AND r.u = t.task_id
GROUP BY t.dag_id, t.task_id
"""
)


def task_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Length of the longest dependency chain ending at each defined task (NULL on cycles)."""
    serialized = _serialized(spark, folder)
    tasks = defined_tasks(serialized)
    return longest_path_depth(tasks, defined_edges(serialized, tasks)).select(
        "dag_id", "task_id", "depth"
    )


def transitive_downstream_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For each defined task, how many other tasks depend on it directly or indirectly."""
    serialized = _serialized(spark, folder)
    tasks = defined_tasks(serialized)
    reach = reachable_pairs(defined_edges(serialized, tasks)).filter(F.col("u") != F.col("d"))
    counts = reach.groupBy("dag_id", F.col("u").alias("task_id")).agg(
        F.count(F.lit(1)).alias("descendants")
    )
    return tasks.join(counts, ["dag_id", "task_id"], "left").select(
        "dag_id", "task_id", F.coalesce(F.col("descendants"), F.lit(0)).cast("bigint").alias("descendants")
    )


def dag_definition_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks that ran but are not defined, and defined tasks that never ran.

    A DAG counts if it has a definition row and ran, even if that row defines no task.
    """
    use_utc(spark)
    serialized = _serialized(spark, folder)
    defined = defined_tasks(serialized)
    ran = table(spark, folder, "task_instance").select("dag_id", "task_id").distinct()
    shared_dags = serialized.select("dag_id").distinct().join(ran.select("dag_id").distinct(), "dag_id")
    d = defined.join(shared_dags, "dag_id", "left_semi").withColumn("_defined", F.lit(True))
    r = ran.join(shared_dags, "dag_id", "left_semi").withColumn("_ran", F.lit(True))
    both = d.join(r, ["dag_id", "task_id"], "full_outer")
    return both.filter(F.col("_defined").isNull() | F.col("_ran").isNull()).select(
        "dag_id",
        "task_id",
        F.when(F.col("_defined").isNull(), "run_not_defined").otherwise("defined_not_run").alias("side"),
    )


def _current_instances(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    use_utc(spark)
    return current_instances(table(spark, folder, "task_instance"), columns)


def _numbered_tasks(serialized: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tasks of every acyclic DAG, numbered from 0 in dependency order, and one row for each such DAG.

    A DAG's row holds ``_layers``: for each depth the tasks of that depth, each as the numbers
    of its upstream tasks.  Tasks of one layer have consecutive numbers.
    """
    tasks = defined_tasks(serialized)
    edges = defined_edges(serialized, tasks)
    depth = longest_path_depth(tasks, edges)
    cyclic = depth.where("depth IS NULL").select("dag_id").distinct()
    order = Window.partitionBy("dag_id").orderBy("depth", "task_id")
    numbered = depth.join(cyclic, "dag_id", "left_anti").withColumn("pos", (F.row_number().over(order) - 1).cast("int"))
    upstream = (
        edges.join(numbered.select("dag_id", F.col("task_id").alias("u"), F.col("pos").alias("_up")), ["dag_id", "u"])
        .groupBy("dag_id", F.col("d").alias("task_id"))
        .agg(F.collect_list("_up").alias("_ups"))
    )
    ups = F.coalesce("_ups", F.array().cast("array<int>")).alias("ups")
    layers = numbered.join(upstream, ["dag_id", "task_id"], "left").groupBy("dag_id", "depth")
    layers = layers.agg(F.sort_array(F.collect_list(F.struct("pos", ups))).alias("_tasks"))
    layer = F.struct("depth", F.col("_tasks.ups").alias("tasks"))
    shapes = layers.groupBy("dag_id").agg(F.sort_array(F.collect_list(layer)).alias("_s"))
    return numbered.select("dag_id", "task_id", "pos"), shapes.select("dag_id", F.col("_s.tasks").alias("_layers"))


def _by_position(value: str, kind: str) -> F.Column:
    """Aggregate the rows of some tasks to an array of ``value``, of type ``kind``, by task number; NULL for numbers left out.

    Numbers after the last row are left out too, and read as NULL.
    """
    rows = F.sort_array(F.collect_list(F.struct("pos", F.col(value).alias("value"))))
    missing = F.lit(None).cast(kind)

    def with_gap(row: F.Column, place: F.Column) -> F.Column:
        before = F.when(place == 0, -1).otherwise(F.get(rows, place - 1)["pos"])
        return F.concat(F.array_repeat(missing, row["pos"] - before - 1), F.array(row["value"]))

    return F.flatten(F.transform(rows, with_gap))


def _heaviest_chain(weight: str, kind: str) -> F.Column:
    """The largest sum of weights along a path, over the columns of one run.

    ``weight`` is SQL for the weight of task number ``n``, of type ``kind``.  Each task's heaviest
    chain is its weight and the heaviest chain among its upstream tasks, which lie in earlier layers.
    """
    return F.array_max(F.expr(f"""
        aggregate(_layers, cast(array() AS array<{kind}>), (done, layer) -> concat(done,
          transform(transform(layer, (ups, i) -> struct(ups, size(done) + i AS n)), task ->
            {weight.format(n="task.n")} + coalesce(array_max(transform(task.ups, up -> done[up])), 0))))
    """))


def critical_path_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Heaviest chain of dependent task durations for every finished run of an acyclic DAG.

    A run becomes one row with its tasks' weights in dependency order, next to its DAG's
    layers, and one ``aggregate`` over the layers adds them up.  The work for each run is
    bounded by its DAG's size and stays in the JVM; there are no rounds.
    """
    numbered, shapes = _numbered_tasks(_serialized(spark, folder))
    runs = table(spark, folder, "dag_runs").where("state IN ('success', 'failed')").select("dag_id", "run_id")
    weights = (
        _current_instances(spark, folder, ["duration"])
        .groupBy("dag_id", "run_id", "task_id")
        .agg(F.max(F.greatest(F.coalesce(F.col("duration"), F.lit(0.0)), F.lit(0.0))).alias("_w"))
        .join(numbered, ["dag_id", "task_id"])
        .groupBy("dag_id", "run_id")
        .agg(_by_position("_w", "double").alias("_weights"))
    )
    per_run = runs.join(shapes, "dag_id").join(weights, ["dag_id", "run_id"], "left")
    chain = _heaviest_chain("coalesce(get(_weights, {n}), 0D)", "double")
    return per_run.select("dag_id", "run_id", chain.alias("critical_s"))


#: More microseconds than any task takes: what counts as worked off for a task that has ended.
_ALL_DONE = 1 << 60


def forecast_completion(
    runs: DataFrame, instances: DataFrame, serialized: DataFrame, moment: dt.datetime
) -> DataFrame:
    """How much longer each run in progress at ``moment`` should take, by its open tasks and their usual times.

    A task usually takes the median time of its successful instances that had ended by then,
    or no time without any.  What is left of a run is the heaviest path through its DAG, where
    ended tasks weigh nothing and running ones what is left of their usual time.  Runs of DAGs
    without tasks or with cycles are left out.
    """
    now = F.lit(moment)
    numbered, shapes = _numbered_tasks(serialized)
    open_runs = runs.where((F.col("start_date") <= now) & F.coalesce(F.col("end_date") > now, F.col("state") == "running"))
    open_runs = open_runs.select("dag_id", "run_id", "start_date")

    def micros(end: F.Column, start: F.Column) -> F.Column:
        return F.unix_micros(end) - F.unix_micros(start)

    ended = current_instances(instances, ["state", "start_date", "end_date"])
    ended = ended.where((F.col("state") == "success") & (F.col("start_date") <= F.col("end_date")) & (F.col("end_date") <= now))
    times = ended.select("dag_id", "task_id", micros(F.col("end_date"), F.col("start_date")).alias("_us"))
    usual = nearest_rank_values(times, ["dag_id", "task_id"], "_us", {"_usual": (1, 2)}).drop("n")
    usual = numbered.join(usual, ["dag_id", "task_id"]).groupBy("dag_id").agg(_by_position("_usual", "bigint").alias("_usual"))

    # a task of several instances is as far as the one that has come least far
    in_open_runs = instances.join(open_runs.select("dag_id", "run_id"), ["dag_id", "run_id"], "left_semi")
    spent = F.when(F.col("end_date") <= now, F.lit(_ALL_DONE)).when(F.col("start_date") <= now, micros(now, F.col("start_date")))
    progress = (
        current_instances(in_open_runs, ["start_date", "end_date"])
        .groupBy("dag_id", "run_id", "task_id")
        .agg(F.min(F.coalesce(spent, F.lit(0))).alias("_spent"))
        .join(numbered, ["dag_id", "task_id"])
        .groupBy("dag_id", "run_id")
        .agg(_by_position("_spent", "bigint").alias("_spent"))
    )
    per_run = open_runs.join(shapes, "dag_id").join(usual, "dag_id", "left").join(progress, ["dag_id", "run_id"], "left")
    left = "greatest(coalesce(get(_usual, {n}), 0L) - coalesce(get(_spent, {n}), 0L), 0L)"
    return per_run.select(
        "dag_id",
        "run_id",
        (micros(now, F.col("start_date")) / 1e6).alias("elapsed_s"),
        (_heaviest_chain(left, "bigint") / 1e6).alias("remaining_s"),
    )


#: The moment that the forecast over a snapshot is made for: shortly after its last midnight.
FORECAST_MOMENT = dt.datetime(2024, 3, 31, 0, 5, tzinfo=dt.timezone.utc)


def run_completion_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Remaining time of every run that was in progress at ``FORECAST_MOMENT``."""
    serialized = _serialized(spark, folder)
    runs, instances = (table(spark, folder, name) for name in ("dag_runs", "task_instance"))
    return forecast_completion(runs, instances, serialized, FORECAST_MOMENT)


# Expected rows, as DuckDB SQL, for run_completion_forecast: every path of every open run, added up.
RUN_COMPLETION_FORECAST_SQL = (
    "WITH RECURSIVE "
    + DEFINED_TASKS_CTE
    + """,
edges AS (
  SELECT DISTINCT l.dag_id, l.t.task_id AS u, d.x AS d
  FROM listed l, UNNEST(l.t.downstream_task_ids) AS d(x)
  WHERE (l.dag_id, l.t.task_id) IN (SELECT (dag_id, task_id) FROM defined)
    AND (l.dag_id, d.x) IN (SELECT (dag_id, task_id) FROM defined)),
reach(dag_id, u, d) AS (
  SELECT dag_id, u, d FROM edges
  UNION
  SELECT r.dag_id, r.u, e.d FROM reach r JOIN edges e ON e.dag_id = r.dag_id AND e.u = r.d),
clock AS (SELECT TIMESTAMPTZ '2024-03-31 00:05:00+00' AS moment),
current AS (
  SELECT * FROM task_instance
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY dag_id, task_id, run_id, map_index
    ORDER BY end_date DESC NULLS LAST, start_date DESC NULLS LAST, try_number DESC NULLS LAST, state NULLS LAST) = 1),
usual AS (
  SELECT dag_id, task_id, quantile_disc(epoch_us(end_date) - epoch_us(start_date), 0.5) AS us
  FROM current, clock WHERE state = 'success' AND start_date <= end_date AND end_date <= moment GROUP BY 1, 2),
open AS (
  SELECT id, dag_id, run_id, start_date FROM dag_runs, clock
  WHERE start_date <= moment AND (end_date > moment OR (end_date IS NULL AND state = 'running'))
    AND dag_id NOT IN (SELECT dag_id FROM reach WHERE u = d)),
remaining AS (
  SELECT o.id, t.dag_id, t.task_id, MAX(CASE
    WHEN i.end_date <= moment THEN 0
    WHEN i.start_date <= moment THEN GREATEST(COALESCE(us, 0) - (epoch_us(moment) - epoch_us(i.start_date)), 0)
    ELSE COALESCE(us, 0) END) AS us
  FROM open o JOIN defined t ON t.dag_id = o.dag_id CROSS JOIN clock
  LEFT JOIN usual ON usual.dag_id = t.dag_id AND usual.task_id = t.task_id
  LEFT JOIN current i ON i.dag_id = o.dag_id AND i.run_id = o.run_id AND i.task_id = t.task_id
  GROUP BY 1, 2, 3),
paths(id, dag_id, task_id, us) AS (
  SELECT id, dag_id, task_id, us FROM remaining
  UNION
  SELECT p.id, p.dag_id, e.d, p.us + n.us
  FROM paths p JOIN edges e ON e.dag_id = p.dag_id AND e.u = p.task_id
  JOIN remaining n ON n.id = p.id AND n.task_id = e.d)
SELECT o.dag_id, o.run_id, (epoch_us(moment) - epoch_us(o.start_date)) / 1e6 AS elapsed_s, MAX(p.us) / 1e6 AS remaining_s
FROM open o JOIN paths p ON p.id = o.id CROSS JOIN clock GROUP BY o.id, 1, 2, 3
"""
)


def upstream_failure_blame(spark: SparkSession, folder: str) -> DataFrame:
    """For each upstream-failed instance, the failed upstream tasks of the same run."""
    serialized = _serialized(spark, folder)
    tasks = defined_tasks(serialized)
    ancestors = reachable_pairs(listed_edges(serialized).select(
        "dag_id", F.col("upstream_task_id").alias("u"), F.col("downstream_task_id").alias("d")
    ))
    cur = _current_instances(spark, folder, ["state"])
    blocked = cur.filter(F.col("state") == "upstream_failed").join(tasks, ["dag_id", "task_id"], "left_semi")
    failed = cur.filter(F.col("state") == "failed").select(
        "dag_id", "run_id", F.col("task_id").alias("cause_task_id")
    ).distinct()
    candidates = blocked.join(
        ancestors.select("dag_id", F.col("d").alias("task_id"), F.col("u").alias("cause_task_id")),
        ["dag_id", "task_id"],
    )
    causes = candidates.join(failed, ["dag_id", "run_id", "cause_task_id"]).select(
        "dag_id", "run_id", "task_id", "map_index", "cause_task_id"
    )
    blamed = causes.select("dag_id", "run_id", "task_id", "map_index").distinct()
    without = blocked.select("dag_id", "run_id", "task_id", "map_index").join(
        blamed, ["dag_id", "run_id", "task_id", "map_index"], "left_anti"
    ).withColumn("cause_task_id", F.lit(None).cast("string"))
    return causes.distinct().unionByName(without)


def instance_event_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check each finished task instance against its life-cycle events in the audit log.

    Audit rows are deduplicated by id and reduced to one row per
    (DAG, task, map index, logical date) before they meet the instances.
    """
    use_utc(spark)
    cur = _current_instances(spark, folder, ["state"]).filter(F.col("state").isin("success", "failed"))
    runs = table(spark, folder, "dag_runs").select("dag_id", "run_id", "execution_date")
    finished = cur.join(runs, ["dag_id", "run_id"])
    audit = table(spark, folder, "audit_log").filter(F.col("event").isin(*LIFECYCLE_EVENTS))
    events = audit.select("id", "dag_id", "task_id", "map_index", "execution_date", "event", "dttm").dropDuplicates(["id"])
    latest = F.max_by(F.col("event"), F.struct(F.col("dttm").isNotNull(), F.col("dttm"), F.col("id")))
    per_instance = events.groupBy("dag_id", "task_id", "map_index", "execution_date").agg(
        F.count(F.lit(1)).alias("events"), latest.alias("last_event")
    )
    joined = finished.join(per_instance, ["dag_id", "task_id", "map_index", "execution_date"], "left")
    return joined.select(
        "dag_id",
        "task_id",
        "run_id",
        "map_index",
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
        "last_event",
        F.coalesce(F.col("last_event") == F.col("state"), F.lit(False)).alias("consistent"),
    )


# Expected rows, as DuckDB SQL, for instance_event_reconciliation.
INSTANCE_EVENT_RECONCILIATION_SQL = """
WITH current AS (
  SELECT * FROM task_instance
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY dag_id, task_id, run_id, map_index
    ORDER BY end_date IS NOT NULL DESC, end_date DESC, start_date IS NOT NULL DESC,
             start_date DESC, try_number DESC NULLS LAST, state NULLS LAST, pool, pool_slots DESC) = 1),
finished AS (
  SELECT c.dag_id, c.task_id, c.run_id, c.map_index, c.state, r.execution_date
  FROM current c JOIN dag_runs r ON r.dag_id = c.dag_id AND r.run_id = c.run_id
  WHERE c.state IN ('success', 'failed')),
events AS (
  SELECT DISTINCT id, dag_id, task_id, map_index, execution_date, event, dttm FROM audit_log
  WHERE event IN ('running', 'success', 'failed', 'up_for_retry', 'up_for_reschedule')),
per_instance AS (
  SELECT dag_id, task_id, map_index, execution_date, COUNT(*) AS events,
         arg_max(event, (COALESCE(epoch_us(dttm), -9223372036854775807), id)) AS last_event
  FROM events GROUP BY 1, 2, 3, 4)
SELECT f.dag_id, f.task_id, f.run_id, f.map_index, COALESCE(p.events, 0) AS events, p.last_event,
       COALESCE(p.last_event = f.state, FALSE) AS consistent
FROM finished f LEFT JOIN per_instance p
  ON p.dag_id = f.dag_id AND p.task_id = f.task_id AND p.map_index = f.map_index
 AND p.execution_date = f.execution_date
"""


def stale_serialized_dags(spark: SparkSession, folder: str) -> DataFrame:
    """DAGs whose definition has changed since their last run began, with the tasks added and removed since then."""
    use_utc(spark)
    started = table(spark, folder, "dag_runs").where("start_date IS NOT NULL")
    last = started.groupBy("dag_id").agg(F.max(F.struct("start_date", "id", "run_id")).alias("last"))
    last = last.select("dag_id", F.col("last.run_id").alias("run_id"), F.col("last.start_date").alias("last_run_start"))
    definitions = table(spark, folder, "serialized_dag")
    changed = definitions.select("dag_id", "last_updated").join(last, "dag_id").where("last_updated > last_run_start")
    defined = defined_tasks(definitions).groupBy("dag_id").agg(F.collect_set("task_id").alias("defined"))
    ran = table(spark, folder, "task_instance").select("dag_id", "run_id", "task_id").join(changed.select("dag_id", "run_id"), ["dag_id", "run_id"])
    ran = ran.groupBy("dag_id").agg(F.collect_set("task_id").alias("ran"))
    both = changed.join(defined, "dag_id", "left").join(ran, "dag_id", "left")
    defined, ran = (F.coalesce(name, F.array().cast("array<string>")) for name in ("defined", "ran"))
    return both.select(
        "dag_id",
        F.col("run_id").alias("last_run_id"),
        "last_run_start",
        "last_updated",
        F.array_sort(F.array_except(defined, ran)).alias("tasks_added"),
        F.array_sort(F.array_except(ran, defined)).alias("tasks_removed"),
    )


STALE_SERIALIZED_DAGS_SQL = """
WITH last AS (
  SELECT dag_id, run_id, start_date FROM dag_runs WHERE start_date IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY dag_id ORDER BY start_date DESC, id DESC) = 1),
changed AS (
  SELECT s.dag_id, l.run_id, l.start_date, s.last_updated,
         CASE WHEN json_valid(s.data) THEN COALESCE(json_extract_string(s.data, '$.dag.tasks[*].task_id'), []) ELSE [] END AS defined,
         (SELECT COALESCE(list(DISTINCT t.task_id), []) FROM task_instance AS t
          WHERE t.dag_id = l.dag_id AND t.run_id = l.run_id) AS ran
  FROM serialized_dag AS s JOIN last AS l ON l.dag_id = s.dag_id AND s.last_updated > l.start_date)
SELECT dag_id, run_id AS last_run_id, start_date AS last_run_start, last_updated,
       list_sort(list_distinct(list_filter(defined, lambda x: NOT list_contains(ran, x)))) AS tasks_added,
       list_sort(list_filter(ran, lambda x: NOT list_contains(defined, x))) AS tasks_removed
FROM changed
"""
