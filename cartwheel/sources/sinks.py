"""Where jobs write their tables, and how.

Output tables live under one root directory. It is read from the session:
``spark.cartwheel.tablesDir`` when set, otherwise a ``cartwheel`` folder in the
session's warehouse directory (``spark.sql.warehouse.dir``), which a cluster
points at shared storage. Every table is replaced as a whole: readers see the
old one until the new one is complete (see :mod:`cartwheel.sources.published`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from cartwheel.sources.published import new_folder, publish

TABLES_DIR_CONF = "spark.cartwheel.tablesDir"


def tables_root(spark: SparkSession) -> str:
    explicit = spark.conf.get(TABLES_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/cartwheel"


def output_path(spark: SparkSession, name: str) -> str:
    return f"{tables_root(spark)}/{name}"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session has none, a folder beside the output tables is used and
    registered, so ``DataFrame.checkpoint`` and streaming checkpoints work.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        configured = f"{tables_root(spark)}/_checkpoints"
        sc.setCheckpointDir(configured)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def write_table(
    df: DataFrame,
    path: str,
    *,
    sort: Sequence[str | Column] | None = None,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back.

    ``sort`` orders the whole table. Read it later with ``read_stored``.
    """
    spark, folder = df.sparkSession, new_folder(path)
    out = df.orderBy(*sort) if sort else df
    writer = out.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    publish(spark, path, folder)
    return spark.read.parquet(folder)


def write_named(df: DataFrame, name: str, **kw) -> DataFrame:
    """Replace the output table ``name`` under the session's tables root."""
    return write_table(df, output_path(df.sparkSession, name), **kw)


def write_clustered_table(
    df: DataFrame,
    name: str,
    path: str,
    *,
    cluster_by: str,
    sort_by: Sequence[str],
    buckets: int = 16,
) -> DataFrame:
    """Replace a bucketed table: rows of one ``cluster_by`` value share a
    bucket, and each file is sorted by ``sort_by``.

    The rows are range-partitioned on (cluster_by, *sort_by) before the
    write, so one very frequent value is split across several tasks and
    files of its bucket instead of landing in a single task, and each task
    writes only the few buckets its range covers. The table is registered
    under ``name`` at ``path`` and read back through the catalog, so later
    joins and aggregations on ``cluster_by`` can use the bucketing.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(n, cluster_by, *sort_by)
        .write.mode("overwrite")
        .option("path", path)
        .bucketBy(buckets, cluster_by)
        .sortBy(*sort_by)
        .saveAsTable(name)
    )
    return spark.table(name)
