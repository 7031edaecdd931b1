"""Loads that stop part way leave no row out and none twice once they are run again."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from removal import remove_files

from tillroll.functions.csv import fields
from tillroll.functions.text import timestamp_from_text
from tillroll.maintenance import retention
from tillroll.sinks import backfill, store
from tillroll.sinks.export import export_table, read_export


class Stopped(Exception):
    """Stands for a lost driver."""


def batch(spark, *keys):
    return spark.createDataFrame([(k, f"row {k}") for k in keys], "k long, v string")


def stop_at(monkeypatch, module, name):
    def stop(*args, **kwargs):
        raise Stopped

    monkeypatch.setattr(module, name, stop)


def stored_keys(spark, path) -> list:
    later = dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=200)
    remove_files(retention.list_expired(spark, path, as_of=later))
    return sorted((r.k for r in store.read_table(spark, path).collect()), key=str)


@pytest.mark.parametrize("ordered", [False, True])
def test_merge_stopped_before_its_log_row(spark, scratch, monkeypatch, ordered):
    path = f"{scratch}/t"
    store.create_or_merge(spark, batch(spark, 1), path, "k")

    def load():
        if ordered:
            backfill.load_in_order(spark, batch(spark, 1, 2, None), path, ["k"], F.lit(1))
        else:
            store.create_or_merge(spark, batch(spark, 1, 2, None), path, "k")

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_at(patch, store, "_append_log")
        load()
    load()
    assert stored_keys(spark, path) == [1, 2, None]


def test_create_stopped_before_its_log_row(spark, scratch, monkeypatch):
    path = f"{scratch}/t"
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_at(patch, store, "_append_log")
        store.create_or_merge(spark, batch(spark, 1, 2), path, "k")
    store.create_or_merge(spark, batch(spark, 2, 3), path, "k")
    assert stored_keys(spark, path) == [1, 2, 3]
    assert [r.operation for r in retention.history(spark, path).orderBy("version").collect()] == ["WRITE", "MERGE"]


def test_replace_stopped_between_its_renames(spark, scratch, monkeypatch):
    path = f"{scratch}/t"
    store.write_table(spark, batch(spark, 1), path)
    rename = store.fs.rename

    def stop_after_retiring(session, source, target):
        if target == path:
            raise Stopped
        rename(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(store.fs, "rename", stop_after_retiring)
        store.write_table(spark, batch(spark, 2), path)
    assert store.table_state(spark, path).exists
    assert stored_keys(spark, path) == [1]
    store.write_table(spark, batch(spark, 2), path)
    assert stored_keys(spark, path) == [2]


def test_row_without_batch_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="belongs to no batch.*row 7"):
        backfill.load_in_order(spark, batch(spark, 7), f"{scratch}/t", ["k"], F.lit(None).cast("int"))


def test_null_keys_are_spread(spark, scratch):
    path = f"{scratch}/t"
    store.create_or_merge(spark, batch(spark, 1), path, "k")
    many = spark.range(5000).select(F.lit(None).cast("long").alias("k"), F.col("id").cast("string").alias("v"))
    keys = store.spread_key(["k"], ["k", "v"])
    assert many.groupBy(F.pmod(keys, F.lit(8))).count().agg(F.max("count")).first()[0] < 1000
    store.create_or_merge(spark, many, path, "k")
    assert store.read_table(spark, path).count() == 5001


def test_key_ranges_of_files_need_no_sort(spark, scratch, capsys):
    spark.range(1000).select(F.col("id").cast("string").alias("k")).repartition(2).write.parquet(f"{scratch}/files")
    files = store.file_entries(spark.read.parquet(f"{scratch}/files"), ["k"])
    files.explain()
    assert "Sort" not in capsys.readouterr().out
    found = files.collect()
    assert sum(f.n for f in found) == 1000 and min(f.key_ranges["k"].low for f in found) == "0" and max(f.key_ranges["k"].high for f in found) == "999"
    assert all(f.size == os.path.getsize(f.location.removeprefix("file:").replace("//", "")) for f in found)


def test_csv_fields_at_the_edges_and_long(spark):
    long = "x," * 50_000
    given = [",C1", "C1,", '"a ""b"", c",d', f'"{long}",7', '"open,1', ""]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(given)], "i int, line string")
    found = [r.f for r in df.select("i", fields(F.col("line")).alias("f")).orderBy("i").collect()]
    assert found == [[None, "C1"], ["C1", None], ['a "b", c', "d"], [long, "7"], ['"open', "1"], [None]]


@pytest.mark.parametrize("format", ["csv", "json", "orc", "parquet"])
def test_exported_text_reads_back_unchanged(spark, scratch, format):
    values = [" padded ", 'say "hi"', "back\\slash", "two\nlines", "a,b", '\\"', "ä"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    export_table(spark, df, f"{scratch}/e", format)
    assert [r.v for r in read_export(spark, f"{scratch}/e", format, df.schema).orderBy("i").collect()] == values


def test_wall_clock_times_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        text = spark.createDataFrame([("2021-03-14 02:30:00.5",), ("2021-02-30 00:00:00",)], "t string")
        hours = [r.h for r in text.select(F.hour(timestamp_from_text(F.col("t"))).alias("h")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert hours == [2, None]
