"""Gap-based sessions: a new session starts after more than ``gap`` of inactivity.

Events are first cut into pieces inside each (actor, hour), so no task holds more
than one actor's hour of events.  Pieces of several loads of the same log can be
put together; then they are joined across hours where the gap between them is small
enough.  That last step works on one row per (actor, active hour), so a long history
never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR_US = 3_600_000_000

PIECE_COLUMNS = ("actor", "slot", "start_us", "end_us", "action_count")


def _merge_within_slots(spans: DataFrame, gap_us: int) -> DataFrame:
    """Join spans of one (actor, slot) that overlap or lie at most a gap apart, and number the results."""
    ordered = Window.partitionBy("actor", "slot").orderBy("start_us", "end_us")
    reach = F.max("end_us").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("start_us") - reach > gap_us), 1).otherwise(0)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.withColumn("_opens", opens)
        .withColumn("piece", F.sum("_opens").over(running))
        .groupBy("actor", "slot", "piece")
        .agg(
            F.min("start_us").alias("start_us"),
            F.max("end_us").alias("end_us"),
            F.sum("action_count").alias("action_count"),
        )
    )


def session_pieces(events: DataFrame, actor: str, ts: str, gap_us: int) -> DataFrame:
    """Cut non-NULL ``ts`` events into pieces of sessions, each inside one slot of an hour or the gap, if longer."""
    time = F.unix_micros(F.col(ts))
    spans = events.select(
        F.col(actor).alias("actor"),
        F.floor(time / max(_HOUR_US, gap_us)).alias("slot"),
        time.alias("start_us"),
        time.alias("end_us"),
        F.lit(1).cast("bigint").alias("action_count"),
    )
    return _merge_within_slots(spans, gap_us).select(*PIECE_COLUMNS)


def join_pieces(pieces: DataFrame, actor: str, gap_us: int) -> DataFrame:
    """Sessions ``(actor, session_start, session_end, action_count)`` from pieces of one or more loads.

    A slot is no shorter than the gap, so only the last piece of one slot and the first
    piece of the next can belong together.  A chain of such links runs back through slots
    that hold a single linked piece and ends at the last piece of the first slot that
    does not; that piece keys the whole chain.
    """
    pieces = _merge_within_slots(pieces, gap_us)
    slots = pieces.groupBy("actor", "slot").agg(
        F.count(F.lit(1)).alias("_pieces"), F.min("start_us").alias("_first"), F.max("end_us").alias("_last")
    )
    by_slot = Window.partitionBy("actor").orderBy("slot")
    linked = (F.lag("slot").over(by_slot) == F.col("slot") - 1) & (
        F.col("_first") - F.lag("_last").over(by_slot) <= gap_us
    )
    slots = slots.withColumn("_linked", F.coalesce(linked, F.lit(False)))
    stop = ~(F.col("_linked") & (F.col("_pieces") == 1))
    earlier = by_slot.rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("_root", F.max(F.when(stop, F.struct("slot", "_pieces"))).over(earlier))
    keyed = pieces.join(slots.select("actor", "slot", "_linked", "_root"), ["actor", "slot"])
    own = F.struct(F.col("slot"), F.col("piece").alias("_pieces"))
    joins_back = F.col("_linked") & (F.col("piece") == 1)
    return (
        keyed.groupBy("actor", F.when(joins_back, F.col("_root")).otherwise(own).alias("_key"))
        .agg(
            F.timestamp_micros(F.min("start_us")).alias("session_start"),
            F.timestamp_micros(F.max("end_us")).alias("session_end"),
            F.sum("action_count").cast("bigint").alias("action_count"),
        )
        .select(F.col("actor").alias(actor), "session_start", "session_end", "action_count")
    )


def sessionize(events: DataFrame, actor: str, ts: str, gap_us: int) -> DataFrame:
    """Sessions ``(actor, session_start, session_end, action_count)`` of non-NULL ``ts`` events.

    A gap of exactly ``gap_us`` microseconds continues the session.
    """
    return join_pieces(session_pieces(events, actor, ts, gap_us), actor, gap_us)
