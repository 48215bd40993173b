"""Semi and anti joins of wide rows with a set of keys, without shuffling the rows that do not matter.

The keys set bits in a filter of a fixed size, which is broadcast.  A row whose bit is not
set has none of the keys; only the others are shuffled and compared exactly.  With more
keys than bits the filter lets everything pass, and the joins are plain ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in the filter; as a broadcast table they take up to 64 MB.
WORDS = 1 << 20


def free_name(name: str, taken: Sequence[str]) -> str:
    """``name``, with underscores in front until no column of ``taken`` has it."""
    used = {column.lower() for column in taken}
    while name.lower() in used:
        name = f"_{name}"
    return name


def _flagged(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, str]:
    """``rows`` with a column that is false if their key is surely not among ``keys``, and its name."""
    word, bits, flag = (free_name(name, rows.columns) for name in ("_word", "_bits", "_among"))
    hashed = F.xxhash64(F.col(key))
    place, bit = F.pmod(hashed, F.lit(WORDS)), F.pmod(F.shiftrightunsigned(hashed, 32), F.lit(64)).cast("int")
    single = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    marks = keys.groupBy(place.alias(word)).agg(F.bit_or(single).alias(bits))
    joined = rows.join(F.broadcast(marks), place == F.col(word), "left")
    held = F.coalesce(F.getbit(F.col(bits), bit) == 1, F.lit(False))
    return joined.withColumn(flag, held).drop(word, bits), flag


def rows_among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``keys``, a table of that one column, which is read twice."""
    flagged, flag = _flagged(rows, keys, key)
    return flagged.where(flag).drop(flag).join(keys, key, "left_semi")


def rows_not_among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is NULL or not in ``keys``; both tables are read twice."""
    flagged, flag = _flagged(rows, keys, key)
    doubtful = flagged.where(flag).drop(flag).join(keys, key, "left_anti")
    return flagged.where(~F.col(flag)).drop(flag).unionByName(doubtful).select(*rows.columns)
