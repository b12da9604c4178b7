"""Stored tables, published through Spark's catalog.

A write never touches files that readers use. Spark writes a new folder, and one
catalog statement then points the table to it, so readers see the old table
until the new one is complete, and a write that stops half-way changes nothing.
Old folders stay for those who still read them; clear them by your storage's
retention rules. Reads list only the current ones.

Tables are known to the catalog by the folder they are stored under. On a
cluster, use a catalog that outlives the session, such as a Hive metastore.
Spark's in-memory catalog forgets the tables when the session ends.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

DATABASE = "cartwheel"
#: Column that parts of a table are stored by.
PART = "part_month"


def open_catalog(spark: SparkSession) -> str:
    """Creates the database of stored tables if need be, and returns properties that tell its catalog from others."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE} WITH DBPROPERTIES ('created_as' = '{uuid.uuid4().hex}')")
    described = spark.sql(f"DESCRIBE DATABASE EXTENDED {DATABASE}").collect()
    return next(r.info_value for r in described if r.info_name == "Properties")


def catalog_name(path: str) -> str:
    """The name in the catalog of the table stored under a folder."""
    path = path.rstrip("/")
    label = re.sub(r"\W", "_", path.rsplit("/", 1)[-1])
    return f"{DATABASE}.{label}_{hashlib.sha1(path.encode()).hexdigest()[:12]}"


def new_folder(path: str) -> str:
    return f"{path.rstrip('/')}/build-{uuid.uuid4().hex}"


def quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def columns_of(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table as last published, or None before its first write."""
    open_catalog(spark)
    name = catalog_name(path)
    if not spark.catalog.tableExists(name):
        return None
    spark.catalog.refreshTable(name)
    return spark.table(name)


def publish(spark: SparkSession, path: str, folder: str) -> None:
    """Makes the rows in `folder` the whole table at `path`."""
    open_catalog(spark)
    spark.sql(f"CREATE OR REPLACE VIEW {catalog_name(path)} AS SELECT * FROM parquet.`{folder}`")


def publish_together(spark: SparkSession, path: str, build: str, tables: Mapping[str, DataFrame]) -> None:
    """Makes a build of several tables current, all by one statement.

    Each table's rows lie under ``path/<table>/build=<build>``. Its view reads the
    build that a view of the whole set names, and so the set changes as one.
    """
    open_catalog(spark)
    current = catalog_name(path)
    if not spark.catalog.tableExists(current):
        spark.sql(f"CREATE VIEW {current} AS SELECT '' AS build")
    for table, rows in tables.items():
        folder = f"{path.rstrip('/')}/{table}"
        name = catalog_name(folder)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name}_builds ({columns_of(rows)}, build string) "
            f"USING parquet PARTITIONED BY (build) LOCATION {quoted(folder)}"
        )
        spark.sql(f"ALTER TABLE {name}_builds ADD IF NOT EXISTS PARTITION (build = {quoted(build)})")
        if not spark.catalog.tableExists(name):
            shown = ", ".join(f"`{c}`" for c in rows.columns)
            spark.sql(f"CREATE VIEW {name} AS SELECT {shown} FROM {name}_builds WHERE build = (SELECT build FROM {current})")
    spark.sql(f"CREATE OR REPLACE VIEW {current} AS SELECT {quoted(build)} AS build")


def create_parts(rows: DataFrame, path: str) -> None:
    """An empty table for such rows, stored by `part_month`."""
    spark = rows.sparkSession
    open_catalog(spark)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {catalog_name(path)} ({columns_of(rows)}) "
        f"USING parquet PARTITIONED BY ({PART}) LOCATION {quoted(new_folder(path))}"
    )


def add_parts(spark: SparkSession, path: str, places: Mapping[str, str]) -> set[str]:
    """Adds the parts that the table lacks, at their places, and returns the others."""
    name = catalog_name(path)
    known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    added = [f"PARTITION ({PART} = '{p}') {place}" for p, place in places.items() if f"{PART}={p}" not in known]
    if added:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(added)}")
    return {p for p in places if f"{PART}={p}" in known}


def append_parts(rows: DataFrame, path: str, parts: Sequence) -> None:
    """Adds rows to the parts they name.

    The parts are known before their files arrive. Whatever a stop leaves behind is
    therefore seen by the next run, which adds only the rows that are missing.
    """
    if parts:
        add_parts(rows.sparkSession, path, {str(p): "" for p in parts})
        name = catalog_name(path)
        rows.select(*rows.sparkSession.table(name).columns).write.insertInto(name)


def switch_parts(spark: SparkSession, path: str, folder: str, parts: Sequence) -> None:
    """Puts the parts written to `folder` in place of the table's own, each by one statement."""
    places = {str(p): f"LOCATION {quoted(f'{folder}/{PART}={p}')}" for p in parts}
    for p in sorted(add_parts(spark, path, places)):
        spark.sql(f"ALTER TABLE {catalog_name(path)} PARTITION ({PART} = '{p}') SET {places[p]}")
