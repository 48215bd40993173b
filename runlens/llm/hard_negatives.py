"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives do.

All rows are laid out along a Hilbert curve and written in blocks, with the least and greatest
value of every dimension in each block.  From these bounds follows, by interval arithmetic,
the range of scores that an anchor can have with a block.  Each anchor is first compared with
the rows around it on the curve.  That shows how good a row must be, and then only tiles with
a block that may hold better ones are read.  Scores are inner products of whole numbers, and exact
below 2^44.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.vectors import is_finite, matrix, usual_length
from runlens.operators.ordered import with_position
from runlens.session import new_scratch_path

#: Rows of a block, which has its own bounds, and of a tile, which one task compares with up to so many windows.
BLOCK_ROWS, TILE_ROWS, TILE_WINDOWS = 512, 65_536, 65_536
#: Tiles whose bounds are looked at in one task.
PAGE_TILES = 64
#: Bits of each dimension that the curve follows.
CURVE_BITS = 4

_ASKED = "window long, anchor long, label long, vector array<double>, low double, high double, home long"
_FOUND = "window long, id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Place of each row's cell (whole numbers below ``2 ** bits``) on the Hilbert curve through all dimensions.

    Keys compare as bytes.  The transformation is the one by J. Skilling (2004), for all rows at once.
    """
    axes = np.ascontiguousarray(cells.T).astype(np.uint32)
    for bit in range(bits - 1, 0, -1):
        lower = np.uint32((1 << bit) - 1)
        for axis in axes:
            turned = (axis >> np.uint32(bit)) & np.uint32(1) == 1
            swapped = np.where(turned, 0, (axes[0] ^ axis) & lower)
            axis ^= swapped
            axes[0] ^= np.where(turned, lower, swapped)
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> np.uint32(bit)) & np.uint32(1) == 1, np.uint32((1 << bit) - 1), np.uint32(0))
    axes ^= flips
    planes = [(axes >> np.uint32(bit)) & np.uint32(1) for bit in range(bits - 1, -1, -1)]
    return [row.tobytes() for row in np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)]


def _laid_out(rows: DataFrame, length: int) -> DataFrame:
    """Write ``id``, ``label`` and ``vector`` in the order of the curve, with the ``tile`` and ``block`` they are in."""
    low, high = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    cells = 1 << CURVE_BITS

    def place(batches):
        for batch in batches:
            scaled = (matrix(batch.column("vector"), length) - low) * (cells / (high - low + 1))
            keys = pa.array(hilbert_keys(scaled.astype(np.int64), CURVE_BITS), pa.binary())
            yield pa.record_batch([*batch.columns, keys], [*batch.schema.names, "curve"])

    placed = rows.mapInArrow(place, "id long, label long, vector array<double>, asks boolean, curve binary")
    numbered = with_position(placed, ["curve", "id"], "place")
    tile, block = (F.floor((F.col("place") - 1) / size).cast("long") for size in (TILE_ROWS, BLOCK_ROWS))
    folder = new_scratch_path(rows.sparkSession, "curve-blocks")
    numbered.select("id", "label", "vector", "asks", tile.alias("tile"), block.alias("block")).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _zones(rows: DataFrame) -> DataFrame:
    """Write the least and greatest value of every dimension in each block."""
    single = rows.select("tile", "block", F.posexplode("vector").alias("i", "x"))
    bounds = single.groupBy("tile", "block", "i").agg(F.min("x").alias("low"), F.max("x").alias("high"))
    ordered = F.array_sort(F.collect_list(F.struct("i", "low", "high")))
    folder = new_scratch_path(rows.sparkSession, "curve-zones")
    bounds.groupBy("tile", "block").agg(ordered.alias("zone")).select("tile", "block", "zone.low", "zone.high").write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def score_ranges(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that each vector can have with anything inside of each zone."""
    plus, minus = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return plus @ low.T + minus @ high.T, plus @ high.T + minus @ low.T


def _reachable(length: int):
    """For each window the tiles that have a block in its range of scores, apart from its home."""

    def choose(asked: pa.Table, zones: pa.Table) -> pa.Table:
        low, high = matrix(zones["low"], length), matrix(zones["high"], length)
        tiles, place = np.unique(zones["tile"].to_numpy(), return_inverse=True)
        parts = []
        for at in range(0, max(asked.num_rows, 1), 1024):
            part = asked.slice(at, 1024)
            least, most = score_ranges(matrix(part["vector"], length), low, high)
            needed = np.zeros((part.num_rows, len(tiles)), bool)
            row, zone = np.nonzero((most >= part["low"].to_numpy()[:, None]) & (least <= part["high"].to_numpy()[:, None]))
            needed[row, place[zone]] = True
            row, found = np.nonzero(needed & (tiles[None, :] != part["home"].to_numpy()[:, None]))
            columns = part.take(pa.array(row)).select(_names(_ASKED))
            parts.append(columns.append_column("tile", pa.array(tiles[found], pa.int64())))
        return pa.concat_tables(parts)

    return choose


def _names(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split(", ")]


def _best(scores: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` best of each row, ties to the smaller id; what is not there has a score of minus infinity."""
    order = np.lexsort([ids, -scores], axis=1)[:, :keep]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _first_best(scores: np.ndarray, keep: int) -> np.ndarray:
    """Columns of the ``keep`` best whole numbers of each row, ties to the first column, in no order."""
    count = scores.shape[1]
    if count <= keep:
        return np.broadcast_to(np.arange(count), scores.shape)
    return np.argpartition(np.arange(count) - scores * count, keep - 1, axis=1)[:, :keep]


def _compare(length: int, keep: int, same_label: bool):
    """The ``keep`` best rows of a tile for each window, block by block."""

    def compare(asked: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("block", "ascending"), ("id", "ascending")])
        ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"], length)
        cuts = np.flatnonzero(np.diff(rows["block"].to_numpy(), prepend=-1, append=-1))
        zones = [reduce.reduceat(vectors, cuts[:-1], axis=0) for reduce in (np.minimum, np.maximum)] if len(ids) else []
        found = []
        for at in range(0, asked.num_rows if len(ids) else 0, 2048):
            part = asked.slice(at, 2048)
            anchor, first, which = np.unique(part["anchor"].to_numpy(), return_index=True, return_inverse=True)
            own, label = matrix(part["vector"], length)[first], part["label"].to_numpy()[first]
            low, high = part["low"].to_numpy().copy(), part["high"].to_numpy()
            scores, names = np.full((len(low), keep), -np.inf), np.zeros((len(low), keep), np.int64)
            least, most = score_ranges(own, *zones)
            for block in np.argsort(-most.max(axis=0), kind="stable"):
                open_to = np.flatnonzero((most[which, block] >= low) & (least[which, block] <= high))
                if not len(open_to):
                    continue
                held = slice(cuts[block], cuts[block + 1])
                needed, row = np.unique(which[open_to], return_inverse=True)
                made = own[needed] @ vectors[held].T
                fits = (label[needed, None] == labels[None, held]) == same_label
                made[~fits | (anchor[needed, None] == ids[None, held])] = -np.inf
                made = made[row]
                made[made > high[open_to, None]] = -np.inf
                better = np.flatnonzero((made >= low[open_to, None]).any(axis=1))
                if len(better):
                    to, made = open_to[better], made[better]
                    made[made < low[to, None]] = -np.inf
                    best = _first_best(made, keep)
                    whole = np.hstack([scores[to], np.take_along_axis(made, best, 1)])
                    scores[to], names[to] = _best(whole, np.hstack([names[to], ids[held][best]]), keep)
                    low[to] = np.maximum(low[to], scores[to, -1])
            row, rank = np.nonzero(scores > -np.inf)
            found.append((part["window"].to_numpy()[row], names[row, rank], scores[row, rank]))
        columns = [np.concatenate(column) for column in zip(*found, strict=True)] or [np.zeros(0)] * 3
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c).cast(kind) for c, kind in zip(columns, types, strict=True)], _names(_FOUND))

    return compare


def best_in_windows(
    asked: DataFrame, rows: DataFrame, zones: DataFrame, length: int, keep: int, *, same_label: bool
) -> DataFrame:
    """``window``, ``rank``, ``id`` and ``score`` of the ``keep`` best rows for each window of scores.

    ``asked`` has a ``window`` (a number of its own), the ``anchor`` with its ``label`` and
    ``vector``, the ``low`` and ``high`` end of the scores, and ``home``, the anchor's tile.
    """
    shares = 1 + asked.count() // TILE_WINDOWS
    share = F.pmod(F.xxhash64("anchor"), F.lit(shares)).cast("int").alias("share")

    def compared(targets: DataFrame) -> DataFrame:
        targets = targets.withColumn("share", share)
        read = rows.join(targets.select("tile", "share").distinct(), "tile").select("tile", "share", "block", "id", "label", "vector")
        read = read.toDF(*read.columns)  # columns of its own, since anchors come from the same table
        both = targets.groupBy("tile", "share").cogroup(read.groupBy("tile", "share"))
        return both.applyInArrow(_compare(length, keep, same_label), _FOUND)

    def ranked(found: DataFrame) -> DataFrame:
        best_first = Window.partitionBy("window").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= keep)

    near = compared(asked.withColumn("tile", F.col("home"))).checkpoint()
    last = near.groupBy("window").agg(F.when(F.count("*") == keep, F.min("score")).alias("last"))
    raised = asked.join(last, "window", "left").withColumn("low", F.greatest("low", "last")).select(*_names(_ASKED))
    page, every = F.floor(F.col("tile") / PAGE_TILES).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))
    pages = 1 + (zones.agg(F.max(page)).first()[0] or 0)
    looking = raised.select("*", share, F.explode(F.sequence(F.lit(0), F.lit(pages - 1))).alias("page"))
    zones = zones.select("*", page.alias("page")).select("*", every.alias("share"))
    choices = looking.groupBy("page", "share").cogroup(zones.groupBy("page", "share"))
    further = choices.applyInArrow(_reachable(length), f"{_ASKED}, tile long").checkpoint()
    return ranked(near.unionByName(compared(further)))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Up to ``negatives`` hard negatives for each of the ``positives`` best positives of each anchor.

    Components become ``floor(scale * component)``, so scores are whole numbers.  A positive is
    another row of the anchor's label.  A hard negative has another label and a score from
    ``least_percent`` to ``most_percent`` of the positive's.  Higher scores go first, ties to the
    smaller key.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows whose key, label or vector is NULL, or whose vector has a component that is NULL or not
    finite or another length than most, take no part.  Of rows that repeat a key, the least by
    label and vector counts.  Keys and labels are integers.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    asks = F.coalesce(is_anchor, F.lit(False)).alias("asks")
    rows = vectors.where(is_finite(vector)).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("vector"), asks
    )
    rows = rows.dropna(subset=["id", "label"])
    length = usual_length(rows, "vector")
    least = F.min(F.struct("label", "vector", "asks")).alias("row")
    single = rows.where(F.size("vector") == length).groupBy("id").agg(least).select("id", "row.*")
    if not length:
        return vectors.sparkSession.createDataFrame([], _MINED)
    laid_out = _laid_out(single, length)
    zones = _zones(laid_out)

    anchors = laid_out.where("asks").select(F.col("id").alias("anchor"), "label", "vector", F.col("tile").alias("home"))
    everything = [F.lit(end).cast("double").alias(name) for name, end in (("low", "-inf"), ("high", "inf"))]
    asked = anchors.select(F.col("anchor").alias("window"), "*", *everything).select(*_names(_ASKED))
    found = best_in_windows(asked, laid_out, zones, length, positives, same_label=True)
    found = found.select(F.col("window").alias("anchor"), F.col("id").alias("positive"), F.col("score").cast("long").alias("reached"))
    pairs = found.select(F.monotonically_increasing_id().alias("window"), "*").checkpoint()

    # the ends of the range in whole numbers, without a division of floating-point numbers
    low = (-F.expr(f"(-{least_percent} * reached) div 100 - int((-{least_percent} * reached) % 100 < 0)")).cast("double")
    high = F.expr(f"({most_percent} * reached) div 100 - int(({most_percent} * reached) % 100 < 0)").cast("double")
    asked = pairs.join(anchors, "anchor").select("window", "anchor", "label", "vector", low.alias("low"), high.alias("high"), "home")
    hits = best_in_windows(asked.where("low <= high"), laid_out, zones, length, negatives, same_label=False)
    return pairs.join(hits, "window").select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"),
        F.col("reached").alias("positive_score"),
        F.col("score").cast("long").alias("negative_score"),
    )


_MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
