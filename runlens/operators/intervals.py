"""Interval operators: clock-hour slicing, peak overlap, regular grids.

Task attempts are half-open intervals ``[start, end)``.  Slicing an interval
by clock hour emits one row per hour it touches, so the work grows with the
total covered time, never with pairs of intervals.  Peak overlap is a sweep:
``+1`` at each start, ``-1`` at each end, and a running total in time order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.operators.ordered import with_extreme_before, with_running_total

HOUR_US = 3_600_000_000
_DAY_US = 86_400_000_000


def _floor_to(micros: Column, unit: int) -> Column:
    return F.floor(micros / unit).cast("bigint") * unit


def hour_slices(frame: DataFrame, start: str, end: str) -> DataFrame:
    """One row per (interval, clock hour) it overlaps, with ``hour`` and ``overlap_s``.

    Intervals must have ``end > start``.
    """
    s = F.unix_micros(F.col(start))
    e = F.unix_micros(F.col(end))
    first = _floor_to(s, HOUR_US)
    last = _floor_to(e - 1, HOUR_US)
    sliced = frame.withColumn(
        "_hour_us", F.explode(F.sequence(first, last, F.lit(HOUR_US).cast("bigint")))
    )
    lo = F.greatest(F.col("_hour_us"), s)
    hi = F.least(F.col("_hour_us") + HOUR_US, e)
    return sliced.withColumn("hour", F.timestamp_micros("_hour_us")).withColumn(
        "overlap_s", (hi - lo) / F.lit(1_000_000.0)
    ).drop("_hour_us")


def peak_overlap(
    intervals: DataFrame, group: str, start: str, end: str, unit: int, weight: str | None = None
) -> DataFrame:
    """Largest number of a group's intervals open at one instant, per group and unit of time.

    Returns ``(group, slot, peak)``, ``slot`` being the start of the unit (``unit`` microseconds
    long), for every unit that some interval of the group overlaps.  With ``weight``, a column of
    whole numbers from 0 on, intervals count as often as it says.  At equal times ends are applied
    before starts, since the intervals are half-open.  A unit entered while intervals are still
    open gets a probe at its start carrying the open count.
    """
    size = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    base = intervals.select(
        F.col(group).alias("_g"), F.unix_micros(start).alias("_s"), F.unix_micros(end).alias("_e"), size.alias("_w")
    )
    starts = base.select("_g", F.col("_s").alias("_t"), F.col("_w").alias("_d"), F.lit(1).alias("_k"))
    ends = base.select("_g", F.col("_e").alias("_t"), (-F.col("_w")).alias("_d"), F.lit(0).alias("_k"))
    first = _floor_to(F.col("_s"), unit) + unit
    last = _floor_to(F.col("_e") - 1, unit)
    crossing = base.filter(first <= last)
    probes = crossing.select("_g", F.explode(F.sequence(first, last, F.lit(unit).cast("bigint"))).alias("_t")).distinct()
    probes = probes.select("_g", "_t", F.lit(0).cast("bigint").alias("_d"), F.lit(2).alias("_k"))
    events = starts.unionByName(ends).unionByName(probes)
    # Order: group (NULL first), time, then ends < starts < probes at one instant.
    order = [F.col("_g").asc_nulls_first(), "_t", "_k"]
    observed = with_running_total(events, order, "_d", "_open").filter(F.col("_k") >= 1)
    slot = F.timestamp_micros(_floor_to(F.col("_t"), unit)).alias("slot")
    return observed.groupBy(F.col("_g").alias(group), slot).agg(F.max("_open").cast("bigint").alias("peak"))


def peak_overlap_per_day(intervals: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """Largest number of a group's intervals open at one instant, as ``(group, day, peak)`` per UTC day."""
    peaks = peak_overlap(intervals, group, start, end, _DAY_US)
    return peaks.select(group, F.to_date("slot").alias("day"), "peak")


def uncovered_time(outer: DataFrame, inner: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """For each outer interval, how much of it no inner interval of the same keys covers.

    Both have ``start`` and ``end`` timestamps; ``keys`` name one outer interval each.  Inner ones
    are cut to the outer one; those without a start or end, or with nothing left, do not count.
    Returns the keys, ``length``, ``uncovered`` and ``longest_gap`` in microseconds.  The inner
    intervals of one outer interval may be spread over many tasks.
    """
    whole = outer.select(*keys, F.unix_micros(start).alias("_from"), F.unix_micros(end).alias("_to"))
    parts = inner.dropna(subset=[start, end]).select(*keys, F.unix_micros(start).alias("_s"), F.unix_micros(end).alias("_e"))
    cut = parts.join(whole, list(keys)).withColumns(
        {"_s": F.greatest("_s", "_from"), "_e": F.least("_e", "_to")}
    ).where("_e > _s").distinct()
    # the end of each outer interval closes its last gap
    closing = whole.select(*keys, F.col("_to").alias("_s"), F.col("_to").alias("_e"), "_from", "_to")
    reached = with_extreme_before(cut.unionByName(closing), keys, ["_s", "_e"], "_e", "_reached")
    gap = F.greatest(F.col("_s") - F.coalesce("_reached", "_from"), F.lit(0))
    return reached.groupBy(*keys).agg(
        F.max(F.col("_to") - F.col("_from")).alias("length"), F.sum(gap).alias("uncovered"), F.max(gap).alias("longest_gap")
    )


def regular_grid(
    frame: DataFrame,
    keys: Sequence[str],
    first: str,
    last: str,
    step: str,
    name: str,
    chunk: int = 4096,
) -> DataFrame:
    """Expand each row into ``first, first + step, ...`` up to ``last`` (integers).

    Long grids are cut into chunks of ``chunk`` points first, and the chunks
    are spread over tasks before the points are generated, so one long grid
    never lands whole in one task.
    """
    span = F.floor((F.col(last) - F.col(first)) / F.col(step)).cast("bigint")
    chunks = frame.select(
        *keys, first, step, span.alias("_span"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), span, F.lit(chunk).cast("bigint"))).alias("_k0"),
    )
    chunks = chunks.repartition(*keys, "_k0")
    k_last = F.least(F.col("_k0") + (chunk - 1), F.col("_span"))
    points = chunks.select(
        *keys, first, step, F.explode(F.sequence(F.col("_k0"), k_last)).alias("_k")
    )
    return points.select(*keys, (F.col(first) + F.col("_k") * F.col(step)).alias(name))
