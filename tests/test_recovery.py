"""Loads that stop while they publish, on every kind of table, and compaction of what loads leave behind."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from removal import remove_files

from test_stopped_loads import Stopped, batch, stop_at, stored_keys
from tillroll.maintenance import retention
from tillroll.sinks import backfill, store
from tillroll.sinks.compaction import compact_table


def keys_after_more_loads(spark, path, *keys) -> list:
    """All keys after another load and a vacuum 200 hours later."""
    store.create_or_merge(spark, batch(spark, *keys), path, "k")
    return stored_keys(spark, path)


def test_merges_into_a_table_of_another_program(spark, scratch):
    path = f"{scratch}/t"
    batch(spark, 1, 2, 3).repartition(2).write.parquet(path)
    store.merge_insert_only(spark, batch(spark, 3, 4), path, "k")
    assert keys_after_more_loads(spark, path, 4, 5) == [1, 2, 3, 4, 5]
    history = retention.history(spark, path).orderBy("version").collect()
    assert [(h.version, h.operation, h.source_rows, h.rows_added) for h in history] == [
        (0, "WRITE", 3, 3),
        (1, "MERGE", 2, 1),
        (2, "MERGE", 2, 1),
    ]


def test_first_ordered_load_stopped_before_its_log_row(spark, scratch, monkeypatch):
    path = f"{scratch}/t"

    def load():
        backfill.load_in_order(spark, batch(spark, 1, 2, None), path, ["k"], F.lit(1))

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_at(patch, store, "_append_log")
        load()
    load()
    assert keys_after_more_loads(spark, path, 7) == [1, 2, 7, None]


@pytest.mark.parametrize("again", [False, True])
def test_replace_stopped_before_its_log_row(spark, scratch, monkeypatch, again):
    path = f"{scratch}/t"
    store.write_table(spark, batch(spark, 1, 2, 3), path)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_at(patch, store, "_append_log")
        store.write_table(spark, batch(spark, 10, 11), path)
    if again:
        store.write_table(spark, batch(spark, 10, 11), path)
    assert keys_after_more_loads(spark, path, 20) == [10, 11, 20]


def test_merge_stopped_while_it_moves_files(spark, scratch, monkeypatch):
    path = f"{scratch}/t"
    store.write_table(spark, batch(spark, 1), path)
    move_files = store.fs.move_files

    def stop_half_way(session, moves):
        move_files(session, moves[: len(moves) // 2])
        raise Stopped

    many = spark.range(2, 50).select(F.col("id").alias("k"), F.lit("x").alias("v"))
    batches = F.col("k") % 5
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(store.fs, "move_files", stop_half_way)
        backfill.load_in_order(spark, many, path, ["k"], batches)
    assert store.read_table(spark, path).count() > 1
    backfill.load_in_order(spark, many, path, ["k"], batches)
    assert stored_keys(spark, path) == sorted(range(1, 50), key=str)


def test_merge_opens_only_files_that_can_match(spark, scratch):
    path = f"{scratch}/t"
    days = spark.createDataFrame([(d, f"2021-01-{d + 1:02d} {h:02d}") for d in range(10) for h in range(6)], "day int, k string")
    backfill.load_in_order(spark, days, path, ["k"], F.col("day"), ["k"])
    observed = {"low_0": "2021-01-04 00", "high_0": "2021-01-04 09"}
    compared = store.keys_to_compare(spark, path, ["k"], store.table_schema(spark, path), observed)
    read = compared.select("k").distinct().collect()
    assert len(read) == 6 and all(r.k.startswith("2021-01-04") for r in read)
    added = store.merge_insert_only(spark, spark.createDataFrame([("2021-01-04 05",), ("2021-01-04 07",), (None,)], "k string"), path, "k")
    assert (added.source_rows, added.inserted_rows) == (3, 2)


def test_values_that_a_column_cannot_hold_are_an_error(spark, scratch):
    path = f"{scratch}/t"
    store.write_table(spark, spark.createDataFrame([(1, 5)], "k long, n int"), path)
    store.merge_insert_only(spark, spark.createDataFrame([(2, 7.0), (3, None)], "k long, n double"), path, "k")
    with pytest.raises(Exception, match="n holds a value that int can't: 7.9"):
        store.merge_insert_only(spark, spark.createDataFrame([(4, 7.9)], "k long, n double"), path, "k")
    assert sorted(tuple(r) for r in store.read_table(spark, path).fillna(0).collect()) == [(1, 5), (2, 7), (3, 0)]


def daily_table(spark, path):
    rows = [(d, k, f"v{d}") for d in range(6) for k in (d, d, d + 1, None)]
    df = spark.createDataFrame(rows, "day int, k int, v string")
    backfill.load_in_order(spark, df, path, ["k"], F.col("day"), ["k", "v"])
    return sorted(map(str, store.read_table(spark, path).collect()))


def test_compaction_keeps_every_row(spark, scratch):
    path = f"{scratch}/t"
    before = daily_table(spark, path)
    compacted = compact_table(spark, path)
    assert (compacted.operation, compacted.inserted_rows) == ("COMPACT", 0)
    assert store.live_files(spark, path).count() == 1
    assert compact_table(spark, path) is None
    assert sorted(map(str, store.read_table(spark, path).collect())) == before
    newest = retention.history(spark, path).first()
    assert (newest.operation, newest.rows_added, newest.files_removed) == ("COMPACT", 0, 6)
    now = dt.datetime.now(dt.timezone.utc)
    assert retention.expired_files(spark, path, as_of=now + dt.timedelta(hours=160)).count() == 0
    assert remove_files(retention.list_expired(spark, path, as_of=now + dt.timedelta(hours=169))) == 6
    assert sorted(map(str, spark.read.parquet(path).collect())) == before
    assert store.merge_insert_only(spark, spark.createDataFrame([(5, "new"), (9, "new")], "k int, v string"), path, "k").inserted_rows == 1
