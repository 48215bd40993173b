"""Reading a live database: types, ranges and staging, with made-up tables in place of a connection."""

from __future__ import annotations

import datetime as dt

import pytest

from runlens import __main__ as command_line
from runlens.jobs.database import load_from_database
from runlens.sources.database import Database

MOMENT = dt.datetime(2024, 3, 1, 12, 0, 0, 250_000)


class StandIn(Database):
    """Hands out frames by name and keeps the reader options it was asked with."""

    frames: dict
    asked: list

    def read(self, spark, **options):
        self.asked.append(options)
        if "query" in options:
            name = options["query"].rsplit(" ", 1)[1]
            column = options["query"].split("(")[1].split(")")[0]
            return self.frames[name].selectExpr(f"min({column}) AS lowest", f"max({column}) AS highest")
        return self.frames[options["dbtable"]]


@pytest.fixture()
def database(spark):
    """Tables as a database may type them: 32-bit ids, times without a zone, upper-case names, further columns."""
    logs = spark.createDataFrame(
        [(i, MOMENT, "d", "t", "running", MOMENT, "ann", "{}") for i in range(1, 41)],
        "ID int, DTTM timestamp_ntz, dag_id string, task_id string, event string, execution_date timestamp_ntz, owner string, extra string",
    )
    instances = spark.createDataFrame([("t", MOMENT, 1.5, "r"), ("t", None, None, "r")], "task_id string, start_date timestamp_ntz, duration float, run_id string")
    made = StandIn("jdbc:none", {"password": "made-up"}, partitions=4)
    object.__setattr__(made, "frames", {"log": logs, "task_instance": instances})
    object.__setattr__(made, "asked", [])
    return made


def test_a_load_reads_every_row_of_the_database_once(spark, database):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    logs = database.frames["log"]
    bounds_only = logs  # the ends of the ranges come from a query of their own
    read = StandIn.read

    def reading(spark, **options):
        database.frames["log"] = bounds_only if "query" in options else logs.mapInPandas(counted, logs.schema)
        return read(database, spark, **options)

    object.__setattr__(database, "read", reading)
    result = load_from_database(spark, database)
    assert not result.rejected
    counts = {(row["table_name"], row["part_month"]): row["row_count"] for row in result.partitions.collect()}
    assert counts == {("orchestration_logs", 202403): 40, ("orchestration_task_instances", 202403): 1, ("orchestration_task_instances", 197001): 1}
    assert seen.value == 40
    first = spark.table("orchestration.orchestration_logs").orderBy("log_id").first()
    assert first["log_dttm"].microsecond == 0


def test_the_command_passes_the_connection_on(spark, monkeypatch):
    given = []

    class Result:
        partitions = spark.range(1)

    monkeypatch.setattr(command_line, "load_from_database", lambda spark, database: given.append(database) or Result)
    monkeypatch.setenv("OWN_PASSWORD", "made-up")
    command_line.main(["load-database", "--url", "jdbc:x", "--user", "reader", "--password-variable", "OWN_PASSWORD", "--connections", "8"])
    assert given == [Database("jdbc:x", {"user": "reader", "password": "made-up"}, {"audit_log": "log"}, 8)]
