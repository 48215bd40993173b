"""Catalog operations: databases, tables, views and ad hoc SQL.

Names are always quoted with backticks and values are bound as parameters,
never pasted into SQL text.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from runlens.specs import TableSpec


def quote(*parts: str) -> str:
    """Backtick-quote a possibly qualified name."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def create_database(spark: SparkSession, name: str, location: str | None = None) -> DataFrame:
    """Create a database if it is missing; return the catalog's listing of it."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quote(name)}"
    if location:
        statement += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(statement)
    return spark.sql(f"DESCRIBE DATABASE {quote(name)}")


def database_location(spark: SparkSession, name: str) -> str:
    """Location URI of a database, without a trailing slash."""
    return spark.catalog.getDatabase(name).locationUri.rstrip("/")


def table_location(spark: SparkSession, spec: TableSpec) -> str:
    """Where the files of a warehouse table live: inside its database's folder."""
    return f"{database_location(spark, spec.database)}/{spec.table}"


def table_exists(spark: SparkSession, database: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{quote(database)}.{quote(name)}")


def create_table(
    spark: SparkSession, spec: TableSpec, recreate: bool = False, location: str | None = None
) -> DataFrame:
    """Create a month-partitioned Parquet table from the declared schema.

    Its files are those at ``location``, by default the table's usual folder.  An
    existing table is kept unless ``recreate``, which drops its catalog entry first.
    Returns the table's columns as the catalog lists them.
    """
    name = quote(spec.database, spec.table)
    if recreate:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    columns = ", ".join(
        f"{quote(f.name)} {f.dataType.simpleString()}" for f in spec.target_schema.fields
    )
    location = (location or table_location(spark, spec)).replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"PARTITIONED BY (part_month) LOCATION '{location}'"
    )
    return spark.sql(f"DESCRIBE TABLE {name}")


def replace_view(spark: SparkSession, database: str, view: str, query: str) -> DataFrame:
    """Store ``query`` as a named view, replacing any earlier definition."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote(database, view)} AS {query}")
    return spark.table(quote(database, view))


def sql_query(
    spark: SparkSession, query: str, args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run caller-supplied Spark SQL with named parameters bound, e.g. ``:dag``."""
    return spark.sql(query, args=dict(args or {}))


def view_scan(spark: SparkSession, database: str, view: str) -> DataFrame:
    """Read a whole view, evaluated against the tables' current contents."""
    return spark.table(quote(database, view))
