"""runlens: Spark jobs over a workflow orchestrator's run history.

The package snapshots the orchestrator's audit log and task-instance tables,
cleans and validates them against declared warehouse schemas, loads them into
month-partitioned Parquet tables, defines report views over them (most active
user per day, per-task activity and mean duration) and exports those views as
CSV.  Around that core it offers batch and streaming analytics over the same
metadata: DAG runs, task attempts, failures, catalog entries and serialized DAG
definitions.

All data work is expressed with Spark DataFrames and Spark SQL, so Catalyst
plans it and executors run it; the Python code only declares plans.
"""

__all__ = [
    "functions",
    "jobs",
    "operators",
    "plans",
    "session",
    "sources",
    "specs",
    "streaming",
    "warehouse",
]
