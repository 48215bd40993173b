"""Order-dependent operators that stay distributed.

A global row number written as ``row_number() OVER (ORDER BY ...)`` moves
every row into one task.  :func:`with_position` numbers rows instead by
range-partitioning on the order, counting rows per partition and adding each
partition's offset, so no task sees more than its own range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.session import shared_scratch

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_position(
    frame: DataFrame, order: Sequence[str | Column], name: str = "position"
) -> DataFrame:
    """Add a 1-based position column following ``order``, which must be total.

    The sorted, tagged rows are checkpointed to the shared checkpoint folder,
    so the row counts and the numbered rows come from the same materialized
    partitions.  The offsets table has one row per partition, which bounds
    the broadcast.
    """
    shared_scratch(frame.sparkSession)
    tagged = (
        frame.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row_tag", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row_tag"), _LOCAL_BITS)
    local = F.col("_row_tag").bitwiseAND((1 << _LOCAL_BITS) - 1)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.withColumn(name, F.col("_offset") + local + 1).drop(
        "_row_tag", "_part", "_offset"
    )


def rank_within_groups(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    name: str = "rank_in_group",
) -> DataFrame:
    """Number rows 1..n inside each group of ``keys`` in the order ``order``.

    Unlike a window partitioned by the group, a group larger than one task
    can hold (one hot DAG or task) is spread over several range partitions.
    """
    positioned = with_position(frame, [*keys, *order], "_pos")
    starts = positioned.groupBy(*keys).agg(F.min("_pos").alias("_start"))
    starts = starts.select(*[F.col(k).alias(f"_g_{k}") for k in keys], "_start")
    same_group = [positioned[k].eqNullSafe(starts[f"_g_{k}"]) for k in keys]
    return (
        positioned.join(starts, same_group)
        .withColumn(name, F.col("_pos") - F.col("_start") + 1)
        .drop("_pos", "_start", *[f"_g_{k}" for k in keys])
    )


def group_sizes_and_ranks(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    rank_name: str = "rank_in_group",
    size_name: str = "group_size",
) -> DataFrame:
    """Like :func:`rank_within_groups`, and also the number of rows in each group."""
    positioned = with_position(frame, [*keys, *order], "_pos")
    bounds = positioned.groupBy(*keys).agg(
        F.min("_pos").alias("_start"), F.max("_pos").alias("_end")
    )
    bounds = bounds.select(*[F.col(k).alias(f"_g_{k}") for k in keys], "_start", "_end")
    same_group = [positioned[k].eqNullSafe(bounds[f"_g_{k}"]) for k in keys]
    return (
        positioned.join(bounds, same_group)
        .withColumn(rank_name, F.col("_pos") - F.col("_start") + 1)
        .withColumn(size_name, F.col("_end") - F.col("_start") + 1)
        .drop("_pos", "_start", "_end", *[f"_g_{k}" for k in keys])
    )


def with_running_total(
    frame: DataFrame, order: Sequence[str | Column], value: str, name: str
) -> DataFrame:
    """Add the running total of ``value`` over the whole frame in ``order``.

    Range partitions are summed locally; each partition then adds the total
    of all partitions before it (one row per partition is broadcast).
    """
    shared_scratch(frame.sparkSession)
    tagged = (
        frame.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row_tag", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_row_tag"), _LOCAL_BITS))
        .checkpoint(eager=True)
    )
    totals = tagged.groupBy("_part").agg(F.sum(value).alias("_part_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", F.coalesce(F.sum("_part_total").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_part").orderBy("_row_tag").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = tagged.withColumn("_local_total", F.sum(value).over(within))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local_total"))
        .drop("_row_tag", "_part", "_offset", "_local_total")
    )


def with_extreme_before(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: str, name: str, *, least: bool = False
) -> DataFrame:
    """Add the greatest ``value`` (or the ``least``) among the rows of the same group that come before each row.

    Groups are rows with equal ``keys``; NULL values do not count.  A group larger than a task
    can hold is spread over range partitions, each of which takes over what the ones before it
    have found for its first group.
    """
    shared_scratch(frame.sparkSession)
    pick, better = (F.min, F.least) if least else (F.max, F.greatest)
    tagged = (
        frame.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_row_tag", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_row_tag"), _LOCAL_BITS))
        .checkpoint(eager=True)
    )
    group = F.struct(*keys)
    ends = tagged.groupBy("_part").agg(
        F.min_by(group, "_row_tag").alias("_first"), F.max_by(group, "_row_tag").alias("_last")
    )
    # one row for each partition from here on: what it has found for its last group
    last = tagged.join(F.broadcast(ends), "_part").where(group.eqNullSafe(F.col("_last")))
    last = last.groupBy("_part", "_first", "_last").agg(pick(value).alias("_found"))
    in_group = Window.partitionBy("_last").orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_order = Window.orderBy("_part")
    carried = last.withColumn("_found", pick("_found").over(in_group)).select(
        "_part", "_first", F.lag("_last").over(in_order).alias("_group"), F.lag("_found").over(in_order).alias("_carried")
    )
    carried = carried.where(F.col("_first").eqNullSafe(F.col("_group"))).select("_part", "_group", "_carried")

    before = Window.partitionBy("_part", *keys).orderBy("_row_tag").rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", pick(value).over(before)).join(F.broadcast(carried), "_part", "left")
    taken = F.when(group.eqNullSafe(F.col("_group")), F.col("_carried"))
    return local.withColumn(name, better(F.col("_local"), taken)).drop("_row_tag", "_part", "_group", "_carried", "_local")


def ceil_fraction(n: Column, numerator: int, denominator: int) -> Column:
    """``ceil(n * numerator / denominator)`` in exact integer arithmetic."""
    return F.floor((n * numerator + (denominator - 1)) / denominator).cast("bigint")


def nearest_rank_values(
    frame: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: dict[str, tuple[int, int]],
    count_name: str = "n",
) -> DataFrame:
    """Exact nearest-rank quantiles per group: the value at position ceil(q * n).

    ``quantiles`` maps an output column to ``q`` as a fraction
    ``(numerator, denominator)``, so 0.99 is ``(99, 100)`` and the position
    is computed without floating-point error.  Groups of any size are spread
    over range partitions; only the picked rows are aggregated.
    """
    ranked = group_sizes_and_ranks(frame.select(*keys, value), keys, [value], "_r", "_n")
    wanted = [ceil_fraction(F.col("_n"), a, b) for a, b in quantiles.values()]
    picked = ranked.filter(_any_equal(F.col("_r"), wanted))
    aggs = [F.max("_n").alias(count_name)] + [
        F.max(F.when(F.col("_r") == w, F.col(value))).alias(name)
        for name, w in zip(quantiles, wanted)
    ]
    return picked.groupBy(*keys).agg(*aggs)


def _any_equal(c: Column, options: Sequence[Column]) -> Column:
    cond = c == options[0]
    for o in options[1:]:
        cond = cond | (c == o)
    return cond
