"""DAG structure from serialized definitions, and graph algorithms over it.

A DAG's structure is one serialized definition, so its size is bounded by
that single row.  Layering and reachability therefore run per DAG as small
grouped pandas functions, with the DAGs spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.text import valid_json

# The part of a serialized definition the structure needs.
DEFINITION_SCHEMA = (
    "struct<dag: struct<tasks: array<struct<task_id: string, "
    "downstream_task_ids: array<string>>>>>"
)


def defined_task_lists(serialized_dag: DataFrame) -> DataFrame:
    """``(dag_id, task)`` with one row per element of ``dag.tasks`` of each definition."""
    parsed = serialized_dag.select(
        "dag_id", F.from_json(valid_json(F.col("data")), DEFINITION_SCHEMA).alias("_doc")
    )
    return parsed.select("dag_id", F.explode("_doc.dag.tasks").alias("task"))


def defined_tasks(serialized_dag: DataFrame) -> DataFrame:
    """Distinct ``(dag_id, task_id)`` of every definition."""
    return (
        defined_task_lists(serialized_dag)
        .select("dag_id", F.col("task.task_id").alias("task_id"))
        .filter(F.col("task_id").isNotNull())
        .distinct()
    )


def listed_edges(serialized_dag: DataFrame) -> DataFrame:
    """Every listed dependency ``(dag_id, upstream_task_id, downstream_task_id)``, once."""
    tasks = defined_task_lists(serialized_dag)
    return (
        tasks.select(
            "dag_id",
            F.col("task.task_id").alias("upstream_task_id"),
            F.explode("task.downstream_task_ids").alias("downstream_task_id"),
        )
        .filter(F.col("upstream_task_id").isNotNull() & F.col("downstream_task_id").isNotNull())
        .distinct()
    )


def defined_edges(serialized_dag: DataFrame, tasks: DataFrame | None = None) -> DataFrame:
    """Edges ``(dag_id, u, d)`` whose both ends are defined tasks of the DAG."""
    tasks = tasks if tasks is not None else defined_tasks(serialized_dag)
    edges = listed_edges(serialized_dag).select(
        "dag_id", F.col("upstream_task_id").alias("u"), F.col("downstream_task_id").alias("d")
    )
    ups = tasks.select("dag_id", F.col("task_id").alias("u"))
    downs = tasks.select("dag_id", F.col("task_id").alias("d"))
    return edges.join(ups, ["dag_id", "u"], "left_semi").join(downs, ["dag_id", "d"], "left_semi")


def _structure_rows(tasks: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per (DAG, task) with the task's downstream list; tasks of a DAG share a group."""
    downs = edges.groupBy("dag_id", F.col("u").alias("task_id")).agg(F.collect_set("d").alias("downstream"))
    return tasks.select("dag_id", "task_id").distinct().join(downs, ["dag_id", "task_id"], "left")


def _layering():
    def layers(frame):
        import pandas as pd

        down = {t: list(d) if d is not None else [] for t, d in zip(frame["task_id"], frame["downstream"])}
        waiting = {t: 0 for t in down}
        for targets in down.values():
            for d in targets:
                if d in waiting:
                    waiting[d] += 1
        depth = {}
        ready = [t for t, n in waiting.items() if n == 0]
        level = 0
        while ready:
            following = []
            for t in ready:
                depth[t] = level
                for d in down[t]:
                    if d in waiting:
                        waiting[d] -= 1
                        if waiting[d] == 0:
                            following.append(d)
            ready = following
            level += 1
        return pd.DataFrame(
            {
                "dag_id": frame["dag_id"].iloc[:1].tolist() * len(down),
                "task_id": list(down),
                "depth": [depth.get(t) for t in down],
            }
        ).astype({"depth": "Int32"})

    return layers


def longest_path_depth(tasks: DataFrame, edges: DataFrame) -> DataFrame:
    """Depth of each task: edges on the longest path ending at it.

    Kahn's layering within each DAG: a task gets depth ``k`` once all its
    upstream tasks have a depth, the last of them ``k - 1``.  Tasks left
    without one lie on a cycle or below one and keep NULL.  A DAG's structure
    is one definition, so each DAG is one small group; the DAGs are spread
    over tasks.  Returns ``(dag_id, task_id, depth)``.
    """
    rows = _structure_rows(tasks, edges)
    return rows.groupBy("dag_id").applyInPandas(_layering(), "dag_id string, task_id string, depth int")


def _closure():
    def reach(frame):
        import pandas as pd

        down = {}
        for u, d in zip(frame["u"], frame["d"]):
            down.setdefault(u, set()).add(d)
        ups, downs = [], []
        for start in down:
            seen, todo = set(), list(down[start])
            while todo:
                x = todo.pop()
                if x not in seen:
                    seen.add(x)
                    todo.extend(down.get(x, ()))
            ups.extend([start] * len(seen))
            downs.extend(seen)
        dag = frame["dag_id"].iloc[0]
        return pd.DataFrame({"dag_id": [dag] * len(ups), "u": ups, "d": downs})

    return reach


def reachable_pairs(edges: DataFrame) -> DataFrame:
    """Transitive closure: ``(dag_id, u, d)`` for every d reachable from u by one or more edges.

    A depth-first search from every task of a DAG, run per DAG (one small
    group each).  The result holds exactly the reachable pairs, which is what
    reachability questions need.
    """
    return (
        edges.select("dag_id", "u", "d")
        .distinct()
        .groupBy("dag_id")
        .applyInPandas(_closure(), "dag_id string, u string, d string")
    )
