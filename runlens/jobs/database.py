"""Warehouse refresh straight from the orchestrator's live database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from runlens.jobs.refresh import REPORT_VIEWS, TABLES, RefreshResult, refresh_from_snapshots
from runlens.session import use_utc
from runlens.sources.database import Database, read_table
from runlens.specs import TableSpec, ViewSpec


def load_from_database(
    spark: SparkSession,
    database: Database,
    *,
    tables: Sequence[TableSpec] = TABLES,
    views: Sequence[ViewSpec] = REPORT_VIEWS,
) -> RefreshResult:
    """Load every table from the database and redefine the views.

    Each table is copied once to the scratch folder, so validation and load see the same rows
    however the database changes, and the database is asked only once.
    """
    use_utc(spark)
    snapshots = {spec.source: read_table(spark, database, spec) for spec in tables}
    return refresh_from_snapshots(spark, snapshots, tables=tables, views=views, stage=True)
