"""The streaming ingest applies each landed file once, in landing order, across restarts."""

from __future__ import annotations

import json
import os
from collections import Counter

from tillroll.maintenance import retention
from tillroll.sinks import backfill, store
from tillroll.sinks.compaction import compact_table
from tillroll.sources.json_lines import text_lines
from tillroll.streaming.basket_stream import apply_batch, start_basket_stream, stream_history


def land(root, name, lines, at):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as handle:
        handle.write("".join(line + "\n" for line in lines))
    os.utime(path, (at, at))


def basket(customer, when, product):
    return json.dumps({"customer_id": customer, "date_of_purchase": when, "basket": [{"product_id": product, "price": 1}]})


def test_stream_stop_and_restart_applies_each_file_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    base = 1_600_000_000
    land(landing, "d=2021-01-01/a.json", [basket("C1", "t1", "P1"), basket("C2", "t2", "P2")], base)
    land(landing, "d=2021-01-02/b.json", [basket("C3", "t1", "P3"), basket("C4", None, "P4"), "{broken"], base + 10)
    land(landing, "d=2021-01-02/c-resent.json", [basket("C3", "t1", "P3"), basket("C4", None, "P4")], base + 20)
    land(landing, "d=2021-01-03/_committed_1", [], base)
    args = (spark, landing, f"{scratch}/transactions", f"{scratch}/quarantine", f"{scratch}/checkpoint")

    first = start_basket_stream(*args, max_files_per_trigger=1)
    first.awaitTermination()
    first_rows = Counter(tuple(r) for r in store.read_table(spark, f"{scratch}/transactions").select("customer_id", "date_of_purchase").collect())
    # Made-up late file landing after the first run; the restart picks up only it.
    land(landing, "d=2021-01-04/d.json", [basket("C5", "t3", "P5"), basket("C6", "t2", "P6")], base + 30)
    second = start_basket_stream(*args, max_files_per_trigger=1)
    second.awaitTermination()
    rows = Counter(tuple(r) for r in store.read_table(spark, f"{scratch}/transactions").select("customer_id", "date_of_purchase").collect())
    assert first_rows == Counter({("C1", "t1"): 1, ("C2", "t2"): 1, ("C4", None): 2})
    assert rows == Counter({("C1", "t1"): 1, ("C2", "t2"): 1, ("C4", None): 2, ("C5", "t3"): 1})
    quarantined = store.read_table(spark, f"{scratch}/quarantine").collect()
    assert [r.line for r in quarantined] == ["{broken"]


def test_many_landed_files_share_data_files(spark, scratch):
    landing, table = os.path.join(scratch, "landing"), f"{scratch}/transactions"
    args = (spark, landing, table, f"{scratch}/quarantine", f"{scratch}/checkpoint")
    # Made-up baskets: each file repeats a purchase time of the file before it, which must not be added again.
    for start, stop in ((0, 20), (20, 40)):
        for i in range(start, stop):
            land(landing, f"f{i}.json", [basket("C", f"t{i:02}", "P"), basket("C", f"t{i + 1:02}", "P"), basket("C", None, "P")], 1_600_000_000 + i)
        start_basket_stream(*args).awaitTermination()
    assert store.live_files(spark, table).count() < 20
    found = [(r.version, r.operation, r.source_rows, r.inserted_rows, r.batch_id) for r in stream_history(spark, table).orderBy("version").collect()]
    assert found == [(i, "MERGE" if i else "WRITE", 3, 2 if i else 3, i // 20) for i in range(40)]
    assert store.read_table(spark, table).count() == 81
    loads = retention.history(spark, table).orderBy("version").collect()
    assert [(r.version, r.rows_added) for r in loads] == [(i, 2 if i else 3) for i in range(40)]
    compact_table(spark, table)
    assert store.read_table(spark, table).count() == 81


def test_a_batch_of_many_small_files_is_passed_over_in_few_tasks(spark, scratch, monkeypatch):
    landing, table, tasks = os.path.join(scratch, "landing"), f"{scratch}/transactions", []
    for i in range(40):
        land(landing, f"f{i}.json", [basket("C", f"t{i}", "P")], 1_600_000_000 + i)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # each file is read by its own task
    load = backfill.load_together
    monkeypatch.setattr(backfill, "load_together", lambda spark, items, *a, **k: (tasks.append(items.rdd.getNumPartitions()), load(spark, items, *a, **k)))
    try:
        lines = text_lines(spark, landing)
        assert lines.rdd.getNumPartitions() >= 40
        apply_batch(spark, lines, 0, table, f"{scratch}/quarantine", "a stream")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert tasks[0] < 20
    assert store.read_table(spark, table).count() == 40
