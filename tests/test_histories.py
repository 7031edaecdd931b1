"""Histories of values, schemas, deliveries and loads, on rows written by hand for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tillroll.maintenance import commit_log, retention
from tillroll.operators.value_history import value_periods, with_value_on_day
from tillroll.plans import landing_reports
from tillroll.plans.basket_loads import load_baskets_by_day, withdraw_day
from tillroll.sinks import backfill, store
from tillroll.sinks.compaction import compact_table
from tillroll.streaming.basket_stream import start_basket_stream, stream_history

UTC = dt.timezone.utc


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def periods(spark):
    delivered = [
        ("a", 5, "f1", 3, dt.datetime(2021, 1, 1, 9, tzinfo=UTC)),
        ("a", 9, "f1", 7, dt.datetime(2021, 1, 1, 9, tzinfo=UTC)),  # later in the same file
        ("a", 5, "f2", 1, dt.datetime(2021, 1, 2, 9, tzinfo=UTC)),  # nothing new
        ("a", None, "f3", 1, dt.datetime(2021, 1, 3, 23, 59, tzinfo=UTC)),
        ("a", 7, "f4", 1, dt.datetime(2021, 1, 4, tzinfo=UTC)),
        ("a", 8, "f5", 1, dt.datetime(2021, 1, 4, tzinfo=UTC)),  # same time, later path
        ("b", None, "f1", 1, dt.datetime(2021, 1, 1, 9, tzinfo=UTC)),
        (None, 1, "f1", 2, dt.datetime(2021, 1, 1, 9, tzinfo=UTC)),
    ]
    df = spark.createDataFrame(delivered, "id string, score int, path string, line_no int, _modified_at timestamp")
    return value_periods(df, "id", "score")


def test_periods_of_unchanged_value(periods):
    found = [(r.id, r.score, r.valid_from.day, r.valid_to and r.valid_to.day) for r in periods.orderBy("id", "valid_from").collect()]
    assert found == [("a", 5, 1, 3), ("a", None, 3, 4), ("a", 8, 4, None), ("b", None, 1, None)]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland"])
def test_value_on_a_day(spark, periods, zone):
    bought = [("a", dt.date(2020, 12, 31)), *[("a", dt.date(2021, 1, d)) for d in (1, 2, 2, 3, 4, 9)], ("A", dt.date(2021, 1, 9)), (None, dt.date(2021, 1, 9)), ("a", None)]
    items = spark.createDataFrame(bought, "id string, day date")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = rows(with_value_on_day(items, periods, "id", "day", "score", "then"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = [None, 5, 5, 5, None, 8, 8, None, None, None]
    assert found == sorted(((*b, e) for b, e in zip(bought, expected)), key=str)


def test_schema_changes_compare_versions_as_numbers(spark):
    schemas = {2: {"k": "int", "v": "int"}, 10: {"k": "int", "v": "string", "w": "int"}, 11: {"K": "int", "v": "string", "w": "int"}}
    listed = [("t", v, i, c, kind) for v, columns in schemas.items() for i, (c, kind) in enumerate(columns.items())]
    df = spark.createDataFrame([*listed, listed[0]], "table_path string, version long, position int, column_name string, data_type string")
    log = spark.createDataFrame([("t", 10, "MERGE"), ("t", 10, "MERGE")], "table_path string, version long, operation string")
    assert rows(commit_log.schema_changes(df, log)) == sorted(
        [
            ("t", 10, "v", "retyped", "int", "string", "MERGE", False),
            ("t", 10, "w", "added", None, "int", "MERGE", True),
            ("t", 11, "k", "removed", "int", None, None, True),
            ("t", 11, "K", "added", None, "int", None, True),
        ],
        key=str,
    )


def test_restorable_versions(spark):
    at = [dt.datetime(2021, 1, 1 + d, tzinfo=UTC) for d in range(9)]
    actions = [(0, "add", "a"), (3, "add", "b"), (5, "add", "c"), (5, "remove", "a"), (7, "remove", "b"), (8, "commit", None)]
    log = spark.createDataFrame(
        [("t", v, at[v], "MERGE", "k", 1, action, f, 1, 1) for v, action, f in actions],
        "table_path string, version long, committed_at timestamp, operation string, merge_key string, source_rows long, "
        "action string, file_path string, size_bytes long, num_records long",
    )
    storage = spark.createDataFrame([("a",), ("c",)], "file_path string")
    found = commit_log.restorable_versions(log, storage).orderBy("version").collect()
    until = at[5] + dt.timedelta(hours=168)
    assert [(r.version, r.needed_files, r.missing_files, r.restorable) for r in found] == [
        (0, 1, 0, True),
        (3, 2, 1, False),
        (5, 2, 1, False),
        (7, 1, 0, True),
        (8, 1, 0, True),
    ]
    assert [r.restorable_until and r.restorable_until.astimezone(UTC) for r in found] == [until, None, None, None, None]


def test_delivery_gaps(spark, scratch):
    days = {"007": ["2021-02-27", "2021-03-01", "2021-03-04-resent", "2021-02-30"], "7": ["2021-01-01"], "x": ["2021-01-01", "2021-01-09"]}
    paths = [
        f"landing/sales/transactions/d={day[:10]}/transactions-{site}{day[10:]}.json" for site, delivered in days.items() for day in delivered
    ]
    listing = [(p, 0, dt.datetime(2021, 1, 1, tzinfo=UTC)) for p in [*paths, "landing/sales/transactions/notes-7.txt"]]
    spark.createDataFrame(listing, "path string, length long, modified_at timestamp").write.parquet(f"{scratch}/landed_files.parquet")
    assert rows(landing_reports.delivery_gaps(spark, scratch)) == [
        ("007", dt.date(2021, 2, 28), dt.date(2021, 2, 28), 1),
        ("007", dt.date(2021, 3, 2), dt.date(2021, 3, 3), 2),
    ]


def test_batches_without_rows_and_late_columns_are_in_the_history(spark, scratch):
    path = f"{scratch}/t"
    df = spark.createDataFrame([(2, "a", None), (4, "b", "x"), (4, "a", "y")], "day int, k string, extra string")
    backfill.load_in_order(spark, df, path, ["k"], F.col("day"), ["k", "extra"], batches=spark.range(1, 6).select(F.col("id").cast("int")), late_columns=["extra"])
    history = retention.history(spark, path).orderBy("version").collect()
    assert [(h.operation, h.source_rows, h.rows_added) for h in history] == [("WRITE", 0, 0), ("MERGE", 1, 1), ("MERGE", 0, 0), ("MERGE", 2, 1), ("MERGE", 0, 0)]
    schemas = store.read_log(spark, path).orderBy("version").select("table_schema").collect()
    assert [len(json.loads(r.table_schema)["fields"]) for r in schemas] == [1, 1, 1, 2, 2]
    assert rows(store.read_table(spark, path)) == [("a", None), ("b", "x")]


#: Baskets made up for the tests: purchase times by landing day.
LANDED = {"2021-01-01": [["t1", "t2"]], "2021-01-02": [["t2", "t3", None, "t3"], []], "2021-01-03": [["t3", "t4", "t2"]], "2021-01-04": [[]]}


@pytest.fixture()
def landing(scratch, tmp_path):
    for day, files in LANDED.items():
        folder = tmp_path / "sales" / "transactions" / f"d={day}"
        folder.mkdir(parents=True)
        for i, times in enumerate(files):
            lines = [json.dumps({"customer_id": day, "basket": [{"product_id": "p", "price": 1}], "date_of_purchase": t}) for t in times]
            (folder / f"transactions-{i}.json").write_text("".join(line + "\n" for line in [*lines, "not json"]))
    return str(tmp_path)


def purchases(spark, path):
    return [(r.customer_id[-1:], r.date_of_purchase) for r in store.read_table(spark, path).orderBy("customer_id", "date_of_purchase").collect()]


def test_withdrawn_day_leaves_no_trace(spark, scratch, landing):
    path = f"{scratch}/t"
    assert len(load_baskets_by_day(spark, landing, path)) == 4
    assert purchases(spark, path) == [("1", "t1"), ("1", "t2"), ("2", None), ("2", "t3"), ("2", "t3"), ("3", "t4")]
    for _ in range(2):
        withdraw_day(spark, landing, path, dt.date(2021, 1, 2))
        assert purchases(spark, path) == [("1", "t1"), ("1", "t2"), ("3", "t3"), ("3", "t4")]
    assert retention.history(spark, path).first().operation == "WITHDRAW"
    compact_table(spark, path)
    with pytest.raises(ValueError, match="combined with those of other days"):
        withdraw_day(spark, landing, path, dt.date(2021, 1, 3))


def test_stream_history_has_each_file_once(spark, scratch, landing):
    args = (spark, f"{landing}/sales/transactions", f"{scratch}/t", f"{scratch}/quarantine", f"{scratch}/checkpoint")
    for _ in range(2):
        start_basket_stream(*args, max_files_per_trigger=2).awaitTermination()
    found = stream_history(spark, f"{scratch}/t").orderBy("version").collect()
    assert len({r.path for r in found}) == len(found) == 5
    assert sum(r.inserted_rows for r in found) == store.read_table(spark, f"{scratch}/t").count()
    assert [r.batch_id for r in found] == [0, 0, 1, 1, 2] and [r.version for r in found] == list(range(5))
