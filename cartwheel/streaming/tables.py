"""Stream sources and idempotent table maintenance for micro-batches.

Every streaming job here follows one pattern, which makes a replayed
micro-batch harmless (a restart after a stop neither loses nor repeats
rows):

1. rows of the batch that a ``known`` table lacks are appended to it (an
   anti-join on the row's key against only the month partitions the batch
   touches, which a literal partition filter prunes at the scan);
2. the output keys the batch touches are recomputed from the ``known``
   tables, not incremented, and upserted into the output table by
   replacing only the month partitions that hold changed rows.

An append that stops half-way is completed by the next run, which finds the rows
that have arrived. An upsert changes nothing until its new files are complete.

Both steps give the same tables when run twice, so the checkpoint's
at-least-once batch replay yields exactly-once results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.spreading import PLAIN_ROWS_PER_TASK, spread_by
from cartwheel.sources.schemas import SCHEMAS
from cartwheel.sources.tables import table_path
from cartwheel.sources.published import PART, append_parts, create_parts, new_folder, read_stored, switch_parts


#: New files that one micro-batch takes at most, so that a backlog needs few batches.
FILES_PER_TRIGGER = 1_000


def stream_table(spark: SparkSession, source: str, name: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A raw table read as a stream, files in arrival (modification) order.

    ``source/name.parquet`` may be one file or a folder of files; each micro-batch
    takes up to ``files_per_trigger`` new files.
    """
    path = table_path(source, name)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_trigger)
        # As a pattern, a path may be a single file. It must not match a folder's files too, or they are read twice.
        .parquet(path.rstrip("/") + "{,}")
    )


#: Rows of a partition that are written to one file, about.
ROWS_PER_FILE = 500_000
#: Partition of rows without a date.
UNDATED = "1900-01-01"


def month_of(date_col: str) -> Column:
    """Partition of a row: the month of a date that never changes for its key."""
    return F.coalesce(F.trunc(F.col(date_col), "month"), F.lit(UNDATED).cast("date"))


def bucket_of(key: str, buckets: int = 64) -> Column:
    """Partition of a row: a hash bucket of its key (for rows without a date)."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def parts_of(rows: DataFrame) -> list:
    """The partitions that rows are in: at most the calendar's months or the bucket count."""
    return [r[0] for r in rows.select(PART).distinct().collect()]


def in_partitions_of(rows: DataFrame) -> Column:
    """A filter that keeps only the partitions ``rows`` touch.

    The short list of partitions comes to the driver and returns as a literal
    ``IN`` on the partition column. Spark prunes a stored table's scan to those
    folders at planning time, which a join on the partition column does not
    guarantee (dynamic pruning needs a selective filter on the other side).
    """
    return F.col(PART).isin(parts_of(rows))


def with_part(df: DataFrame, part: str | Column) -> DataFrame:
    return df.withColumn(PART, month_of(part) if isinstance(part, str) else part)


def sizes_of(rows: DataFrame) -> dict:
    """How many rows each partition has: at most the calendar's months or the bucket count."""
    return dict(map(tuple, rows.groupBy(PART).count().collect()))


def gathered(rows: DataFrame, keys: Sequence[str], sizes: Mapping) -> DataFrame:
    """The rows as they are to be written: each partition in few tasks, and equal keys in one.

    Large partitions are cut into slices by key, told by the new column ``_slice``. Rows are
    therefore shuffled once, both for grouping by partition, slice and keys and for the write.
    """
    slices = math.ceil(max(sizes.values(), default=1) / ROWS_PER_FILE)
    dealt = rows.withColumn("_slice", F.pmod(F.xxhash64(*keys), F.lit(slices)))
    return spread_by(dealt, [PART, "_slice"], sum(sizes.values()), PLAIN_ROWS_PER_TASK)


def append_new(rows: DataFrame, path: str, keys: Sequence[str], part: str | Column) -> None:
    """Append the rows whose key is not yet in the table at ``path``, one for each key.

    ``part`` (a date column, partitioned by month, or an expression) must be the
    same for all rows of a key, so only the stored partitions present in the batch
    are read. The rows are read twice, first to count them, so they should be cheap to read.
    """
    spark, rows = rows.sparkSession, with_part(rows, part)
    sizes, known = sizes_of(rows), read_stored(spark, path)
    if known is None:
        create_parts(rows, path)
    else:
        rows = rows.join(known.where(F.col(PART).isin(list(sizes))).select(PART, *keys), [PART, *keys], "left_anti")
    append_parts(gathered(rows, keys, sizes).dropDuplicates([PART, "_slice", *keys]), path, list(sizes))


def upsert(
    rows: DataFrame, path: str, keys: Sequence[str], part: str | Column, compare: Sequence[str] | None = None
) -> None:
    """Insert or replace ``rows`` (unique on ``keys``) in the table at ``path``.

    ``part`` gives each row its partition as in :func:`append_new`. Only
    rows that are new or differ in ``compare`` columns (all non-key columns
    by default) count as changes; the partitions holding a change are
    written anew, and each then takes its old one's place at once. Rows of other
    keys in them are never at risk.

    Old and new rows meet by grouping, not by a join, so none of them are
    sent to Spark's driver, and each is shuffled once.
    """
    spark, folder = rows.sparkSession, new_folder(path)
    # The table is read first: that refreshes it, and Spark then drops all kept rows that were made from it.
    stored = read_stored(spark, path)
    # the rows are counted first and then written; keep them
    rows = with_part(rows, part).persist()
    sizes = sizes_of(rows)
    if stored is None:
        create_parts(rows, path)
        merged, parts = gathered(rows, keys, sizes).drop("_slice"), list(sizes)
    else:
        values = [c for c in rows.columns if c not in keys and c != PART]
        # a key never changes partition, so only the batch's partitions are read
        old = stored.where(F.col(PART).isin(list(sizes)))
        both = rows.select(PART, *keys, F.struct(F.lit(True).alias("_new"), *values).alias("_row")).unionByName(
            old.select(PART, *keys, F.struct(F.lit(False).alias("_new"), *values).alias("_row"))
        )
        before, now = (F.any_value(F.when(F.col("_row._new") == new, F.col("_row")), True) for new in (False, True))
        pairs = (
            gathered(both, keys, Counter(sizes) + Counter(sizes_of(old)))
            .groupBy(PART, "_slice", *keys)
            .agg(before.alias("_before"), now.alias("_now"))
            .persist()
        )
        compared = values if compare is None else compare
        same = reduce(lambda a, b: a & b, [F.col(f"_now.{c}").eqNullSafe(F.col(f"_before.{c}")) for c in compared], F.lit(True))
        parts = parts_of(pairs.where(F.col("_now").isNotNull() & (F.col("_before").isNull() | ~same)))
        row = F.coalesce("_now", "_before")
        merged = pairs.where(F.col(PART).isin(parts)).select(PART, *keys, *(row[c].alias(c) for c in values))
    if parts:
        merged.select(*rows.columns).write.partitionBy(PART).parquet(folder)
        switch_parts(spark, path, folder, parts)
    if stored is not None:
        pairs.unpersist()
    rows.unpersist()
