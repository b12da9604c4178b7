"""Appends and upserts read only the stored partitions a batch touches, and
give the same table as a full recomputation."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cartwheel.sources.sinks import write_table
from cartwheel.sources.published import publish_together, read_stored
from cartwheel.streaming import tables
from cartwheel.streaming.tables import PART, append_new, in_partitions_of, upsert, with_part

SCHEMA = "k long, d date, v long"


def stored_rows(spark, path):
    return sorted(
        (r.k, r.d, r.v) for r in read_stored(spark, path).select("k", "d", "v").collect()
    )


def scan_filters(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "PartitionFilters" in line]


def test_stored_scan_is_pruned_to_touched_months(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    path = tempfile.mkdtemp(prefix="upsert-") + "/t"
    base = [(k, dt.date(2024, 1, 1) + dt.timedelta(days=k * 7), k) for k in range(60)]
    upsert(spark.createDataFrame(base, SCHEMA), path, ["k"], "d")
    touched = [(3, dt.date(2024, 1, 22), 0), (9, dt.date(2024, 3, 4), 0)]
    batch = with_part(spark.createDataFrame(touched, SCHEMA), "d")
    pruned = read_stored(spark, path).where(in_partitions_of(batch))
    filters = scan_filters(pruned)
    assert filters and all("IN (2024-01-01,2024-03-01)" in f for f in filters), filters
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    months = {r[PART] for r in pruned.select(PART).distinct().collect()}
    assert months == {dt.date(2024, 1, 1), dt.date(2024, 3, 1)}


def test_upsert_and_append_match_recomputation(spark):
    path = tempfile.mkdtemp(prefix="upsert-") + "/t"
    base = [(k, dt.date(2024, 1, 1) + dt.timedelta(days=k * 7), k) for k in range(60)]
    upsert(spark.createDataFrame(base, SCHEMA), path, ["k"], "d")
    # a changed row, an unchanged row, a new row in a new month and a row
    # without a date (it has a partition of its own)
    batch = [
        (3, base[3][1], 100),
        (4, base[4][1], 4),
        (70, dt.date(2026, 5, 1), 70),
        (71, None, 71),
    ]
    upsert(spark.createDataFrame(batch, SCHEMA), path, ["k"], "d")
    expected = {k: (k, d, v) for k, d, v in base}
    expected.update({k: (k, d, v) for k, d, v in batch})
    assert stored_rows(spark, path) == sorted(expected.values(), key=lambda r: r[0])

    # rerunning the same batch changes nothing
    upsert(spark.createDataFrame(batch, SCHEMA), path, ["k"], "d")
    assert stored_rows(spark, path) == sorted(expected.values(), key=lambda r: r[0])

    # appends keep stored keys and add only unknown ones
    more = spark.createDataFrame([(3, base[3][1], -1), (80, dt.date(2024, 2, 5), 80)], SCHEMA)
    append_new(more, path, ["k"], "d")
    expected[80] = (80, dt.date(2024, 2, 5), 80)
    got = stored_rows(spark, path)
    assert got == sorted(expected.values(), key=lambda r: r[0])
    assert read_stored(spark, path).where(F.col("v") == -1).count() == 0


def test_a_stop_before_publishing_changes_nothing_and_a_rerun_completes(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="upsert-") + "/t"
    base = [(k, dt.date(2024, 1, 1) + dt.timedelta(days=k * 7), k) for k in range(20)]
    upsert(spark.createDataFrame(base, SCHEMA), path, ["k"], "d")
    earlier = read_stored(spark, path)
    batch = spark.createDataFrame([(3, base[3][1], 100), (50, dt.date(2024, 1, 9), 50)], SCHEMA)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(tables, "switch_parts", stop)
        m.setattr(tables, "append_parts", stop)
        for write in (lambda: upsert(batch, path, ["k"], "d"), lambda: append_new(batch, path, ["k"], "d")):
            with pytest.raises(KeyboardInterrupt):
                write()
    assert stored_rows(spark, path) == base

    upsert(batch, path, ["k"], "d")
    want = {r[0]: r for r in base} | {3: (3, base[3][1], 100), 50: (50, dt.date(2024, 1, 9), 50)}
    assert stored_rows(spark, path) == sorted(want.values())
    assert earlier.count() == 21  # a frame made before the change can still be read


def test_an_append_that_stopped_half_way_is_completed(spark):
    path = tempfile.mkdtemp(prefix="append-") + "/t"
    rows = [(k, dt.date(2024, 1, 1) + dt.timedelta(days=k * 7), k) for k in range(40)]
    append_new(spark.createDataFrame(rows[:7], SCHEMA), path, ["k"], "d")
    for _ in range(2):
        append_new(spark.createDataFrame(rows, SCHEMA), path, ["k"], "d")
        assert stored_rows(spark, path) == rows


def test_replacing_a_table_keeps_the_old_one_until_the_new_one_is_complete(spark):
    path = tempfile.mkdtemp(prefix="replace-") + "/t"
    old = write_table(spark.range(10), path)
    with pytest.raises(Exception, match="half-way"):
        write_table(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("half-way"))).alias("id")), path)
    assert read_stored(spark, path).count() == 10
    write_table(spark.range(3), path)
    assert read_stored(spark, path).count() == 3 and old.count() == 10


def test_tables_are_published_together(spark):
    path = tempfile.mkdtemp(prefix="set-") + "/set"
    for build, n in (("first", 3), ("second", 5)):
        made = {t: spark.range(n).withColumn("t", F.lit(t)) for t in ("a", "b")}
        for t, rows in made.items():
            rows.write.parquet(f"{path}/{t}/build={build}")
        if build == "second":
            assert {read_stored(spark, f"{path}/{t}").count() for t in made} == {3}
        publish_together(spark, path, build, made)
        assert {read_stored(spark, f"{path}/{t}").count() for t in made} == {n}
    filters = scan_filters(read_stored(spark, f"{path}/a"))
    assert filters and all("second" in f for f in filters), filters


def test_upsert_computes_its_rows_once(spark, tmp_path):
    path, computed = f"{tmp_path}/t", spark.sparkContext.accumulator(0)
    upsert(spark.createDataFrame([(k, dt.date(2024, 1, 1), k) for k in range(20)], SCHEMA), path, ["k"], "d")

    @F.udf("long")
    def raised(v):
        computed.add(1)
        return v + 1

    upsert(read_stored(spark, path).select("k", "d", raised("v").alias("v")), path, ["k"], "d")
    assert stored_rows(spark, path) == [(k, dt.date(2024, 1, 1), k + 1) for k in range(20)]
    assert computed.value == 20
