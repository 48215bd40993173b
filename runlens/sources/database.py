"""Reading the orchestrator's live metadata database over JDBC.

A table is read in parallel, by ranges of a number or a time.  Each range is a query of its
own, so a table that changes meanwhile should be copied once and then worked on; the load
jobs do so.  Databases often use narrower types than the declared ones, which hold the same values.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.specs import TableSpec

#: Types whose every value the other type holds as well.
_WIDER = {
    T.LongType: (T.ByteType, T.ShortType, T.IntegerType),
    T.IntegerType: (T.ByteType, T.ShortType),
    T.DoubleType: (T.FloatType, T.ByteType, T.ShortType, T.IntegerType),
    T.TimestampType: (T.TimestampNTZType, T.DateType),
    T.StringType: (T.CharType, T.VarcharType),
}


@dataclass(frozen=True)
class Database:
    """A JDBC connection, and how its tables are named and read.

    ``properties`` are JDBC reader options such as ``user``, ``password`` and ``driver``.
    ``tables`` gives the database's name of a source where it is another one.
    ``partitions`` is the most connections that a table is read by at the same time.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    tables: Mapping[str, str] = field(default_factory=lambda: {"audit_log": "log"})
    partitions: int = 32

    def read(self, spark: SparkSession, **options: str) -> DataFrame:
        """What one set of reader options gives."""
        given = {"fetchsize": "10000", **self.properties, **options}
        return spark.read.format("jdbc").option("url", self.url).options(**given).load()


def widened(frame: DataFrame, declared: T.StructType) -> DataFrame:
    """The declared columns, found without regard to case, and narrower types cast to the declared ones.

    Columns that are missing or of a type that may not fit are left for the validation to report.
    """
    present = {field.name.lower(): field for field in frame.schema.fields}
    columns = []
    for wanted in declared.fields:
        held = present.get(wanted.name.lower())
        if held is not None:
            fits = isinstance(held.dataType, _WIDER.get(type(wanted.dataType), ()))
            column = F.col(f"`{held.name}`")
            columns.append((column.cast(wanted.dataType) if fits else column).alias(wanted.name))
    return frame.select(*columns)


def read_table(spark: SparkSession, database: Database, spec: TableSpec) -> DataFrame:
    """The source table of ``spec`` with its declared columns, split by ``spec.split_by``.

    The ends of the ranges are asked for first.  They only shape the ranges: rows beyond them
    and rows without a value are read too.  Only the declared columns leave the database.
    """
    name = database.tables.get(spec.source, spec.source)
    options = {"dbtable": name}
    if spec.split_by and database.partitions > 1:
        ends = f"SELECT MIN({spec.split_by}) AS lowest, MAX({spec.split_by}) AS highest FROM {name}"
        low, high = database.read(spark, query=ends).select(*[F.col(c).cast("string") for c in ("lowest", "highest")]).first()
        if low is not None and low != high:
            options |= {"partitionColumn": spec.split_by, "lowerBound": low, "upperBound": high}
            options["numPartitions"] = str(database.partitions)
    return widened(database.read(spark, **options), spec.source_schema)
