"""Current task instances: one row per task-instance key.

The task-instance snapshot can hold a key more than once: exact copies, and
stale copies of a finished attempt still marked running.  The current row of a
key is the one with the latest end date (a set end date beats a missing one),
then the latest start date (likewise), then the highest try number.  Rows that
still tie are settled in one fixed order: the smallest state, the smallest pool,
the most pool slots.

The reduction is one aggregation with ``min`` over a struct of the ordering
fields followed by the kept columns: each executor first keeps one candidate
per key (partial aggregation), so only one row per key and partition crosses
the shuffle, and no window has to hold a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSTANCE_KEY = ("dag_id", "task_id", "run_id", "map_index")


def latest_attempt_order(present: Sequence[str]) -> list[Column]:
    """Ordering fields, of which the current row has the least; NULL comes last in each."""
    latest = [F.unix_micros("end_date"), F.unix_micros("start_date"), F.col("try_number")]
    fields = [-value for value in latest]
    fields += [F.col(name) for name in ("state", "pool") if name in present]
    fields += [-F.col("pool_slots")] if "pool_slots" in present else []
    parts = [part for field in fields for part in (field.isNull(), field)]
    return [part.alias(f"_k{i}") for i, part in enumerate(parts)]


def current_instances(
    task_instance: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Reduce task instances to one current row per key.

    ``columns`` lists the non-key columns to keep (all by default); asking for
    few keeps the aggregation buffers small.  The minimum is taken over the
    ordering fields followed by the kept columns, so rows that tie on the
    ordering are settled by their values and the result never depends on
    input order.
    """
    wanted = [c for c in (columns or task_instance.columns) if c not in INSTANCE_KEY]
    if not wanted:
        return task_instance.select(*INSTANCE_KEY).distinct()
    best = F.min(F.struct(*latest_attempt_order(task_instance.columns), *[F.col(c) for c in wanted]))
    return (
        task_instance.groupBy("dag_id", "run_id", "task_id", "map_index")
        .agg(best.alias("_current"))
        .select(*INSTANCE_KEY, *[F.col(f"_current.{c}").alias(c) for c in wanted])
    )
