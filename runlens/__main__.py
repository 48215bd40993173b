"""Command line: run a job or a query with ``spark-submit``.

Examples::

    spark-submit --py-files runlens.zip -m runlens refresh --snapshot s3a://b/snap
    spark-submit ... -m runlens refresh --snapshot s3a://b/snap --configuration tables.json
    spark-submit --jars postgresql.jar ... -m runlens load-database --url jdbc:postgresql://host/airflow --user reader
    spark-submit ... -m runlens export --out s3a://b/exports
    spark-submit ... -m runlens query task_duration_percentiles --snapshot s3a://b/snap --out s3a://b/r
    spark-submit ... -m runlens stream logs_to_warehouse --source s3a://b/audit --state s3a://b/streams/logs \
        --table orchestration.streamed_logs

``load-database`` takes the password from the environment variable that ``--password-variable``
names.  ``query`` writes the result as Parquet when ``--out`` is given and shows it
otherwise.  ``stream`` runs until stopped, one micro-batch per ``--every``.
"""

from __future__ import annotations

import argparse
import inspect
import json
import os

from pyspark.sql import SparkSession

from runlens.jobs import export, load, refresh, upsert
from runlens.jobs.archive import archive_of
from runlens.jobs.configured import refresh_configured
from runlens.jobs.database import load_from_database
from runlens.jobs.erase import erase_person, files_with_person
from runlens.jobs.incremental import append_new_logs
from runlens.plans import audit, loading, models, reports, runs, steps, structure, tasks
from runlens.session import apply_cluster_settings, use_utc
from runlens.sources.database import Database
from runlens.sources.snapshots import read_snapshot, source_path
from runlens.specs import LOGS_TABLE, WAREHOUSE_DATABASE
from runlens.streaming import jobs as streams
from runlens.streaming.source import audit_stream, run_continuously
from runlens.warehouse.catalog import table_exists

QUERY_MODULES = (reports, loading, audit, runs, tasks, structure, models, steps, load, refresh, upsert)


def _queries() -> dict:
    """Every public function of the query modules that takes (spark, folder)."""
    found = {}
    for module in QUERY_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                found[name.removesuffix("_step")] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="runlens", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p_refresh = sub.add_parser("refresh", help="validate and reload both warehouse tables, redefine views")
    p_refresh.add_argument("--snapshot", required=True)
    p_refresh.add_argument("--configuration", help="JSON file with the tables and views to refresh instead")
    p_load = sub.add_parser("load-database", help="reload both warehouse tables from the live database")
    p_load.add_argument("--url", required=True, help="JDBC address of the database")
    p_load.add_argument("--user")
    p_load.add_argument("--password-variable", default="DATABASE_PASSWORD")
    p_load.add_argument("--driver", help="class of the JDBC driver, if Spark does not know it from the address")
    p_load.add_argument("--log-table", default="log", help="the database's name of the audit log")
    p_load.add_argument("--connections", type=int, default=32, help="how many connections read a table at a time")
    p_export = sub.add_parser("export", help="export both report views as CSV")
    p_export.add_argument("--out", required=True)
    p_append = sub.add_parser("append-logs", help="append audit rows that the logs table does not hold yet")
    p_append.add_argument("--snapshot", required=True)
    p_merge = sub.add_parser("merge-instances", help="merge task instances into the current-state table")
    p_merge.add_argument("--snapshot", required=True)
    p_merge.add_argument("--database", default=WAREHOUSE_DATABASE)
    p_erase = sub.add_parser("erase-person", help="replace a person's name in the logs table and its archive")
    p_erase.add_argument("--person", required=True)
    p_erase.add_argument("--replacement", default="erased")
    p_query = sub.add_parser("query", help="run one query over a snapshot folder")
    p_query.add_argument("name", choices=sorted(_queries()))
    p_query.add_argument("--snapshot", required=True)
    p_query.add_argument("--out")
    p_stream = sub.add_parser("stream", help="run a streaming job until stopped")
    p_stream.add_argument("name", choices=[*streams.BATCH_JOBS, "logs_to_warehouse"])
    p_stream.add_argument("--source", required=True, help="folder receiving audit_log Parquet files")
    p_stream.add_argument("--state", required=True, help="folder for the job's progress and written batches")
    p_stream.add_argument("--table", help="table that logs_to_warehouse appends to")
    p_stream.add_argument("--every", default="1 minute")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"runlens-{args.command}").getOrCreate()
    if not spark.sparkContext.master.startswith("local"):
        apply_cluster_settings(spark)
    use_utc(spark)
    if args.command == "refresh" and args.configuration:
        text = "\n".join(row[0] for row in spark.read.text(args.configuration, wholetext=True).collect())
        refresh_configured(spark, args.snapshot, json.loads(text)).partitions.show(truncate=False)
    elif args.command == "load-database":
        given = {"user": args.user, "password": os.environ.get(args.password_variable), "driver": args.driver}
        properties = {name: value for name, value in given.items() if value}
        database = Database(args.url, properties, {"audit_log": args.log_table}, args.connections)
        load_from_database(spark, database).partitions.show(truncate=False)
    elif args.command == "refresh":
        refresh.refresh_warehouse(spark, args.snapshot).show(truncate=False)
    elif args.command == "export":
        export.export_views(spark, args.out).show(truncate=False)
    elif args.command == "append-logs":
        batch = read_snapshot(spark, source_path(args.snapshot, LOGS_TABLE.source))
        append_new_logs(batch, LOGS_TABLE).groupBy("part_month").count().show()
    elif args.command == "merge-instances":
        upsert.upsert_task_instances(spark, args.snapshot, args.database).groupBy("state").count().show()
    elif args.command == "erase-person":
        for spec in (LOGS_TABLE, archive_of(LOGS_TABLE)):
            if table_exists(spark, spec.database, spec.table):
                erase_person(spark, args.person, args.replacement, spec).show(10_000)
                print(f"Files of earlier versions of {spec.table} that hold the name and are to be deleted:")
                for row in files_with_person(spark, args.person, spec).toLocalIterator():
                    print(row["file_path"])
    elif args.command == "query":
        result = _queries()[args.name](spark, args.snapshot)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, truncate=False)
    else:
        stream, table = audit_stream(spark, args.source), None
        if args.name == "logs_to_warehouse":
            if not args.table:
                parser.error("logs_to_warehouse needs --table")
            writer, table = streams.logs_writer(stream), args.table
        else:
            writer = streams.batch_writer(stream, streams.BATCH_JOBS[args.name][0], args.state)
        query = run_continuously(writer, f"{args.state}/checkpoint", args.every, table)
        query.awaitTermination()


if __name__ == "__main__":
    main()
