"""Ordered insert-only loads computed in one pass equal loading batch by batch."""

from __future__ import annotations

import os
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.maintenance import commit_log
from tillroll.operators.ordered_merge import first_batch_rows
from tillroll.sinks import backfill, store

ROW = st.tuples(st.integers(0, 5), st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"])), st.integers(0, 9))


def sequential(rows):
    """Load batch after batch, each insert-only on the key, as a loop would."""
    table = []
    for batch in sorted({b for b, _, _ in rows}):
        present = {k for _, k, _ in table if k is not None}
        table += [r for r in rows if r[0] == batch and (r[1] is None or r[1] not in present)]
    return Counter(table)


@settings(max_examples=25, deadline=None)
@given(st.lists(ROW, max_size=30))
def test_one_pass_equals_sequential_merges(spark, rows):
    df = spark.createDataFrame(rows, "batch int, k string, v int")
    kept = first_batch_rows(df, ["k"], F.col("batch")).select("batch", "k", "v").collect()
    assert Counter(tuple(r) for r in kept) == sequential(rows)


def test_keys_are_never_broadcast(spark):
    df = spark.createDataFrame([(1, "a", 1), (2, "a", 2), (2, None, 3)], "batch int, k string, v int")
    kept = first_batch_rows(df, ["k"], F.col("batch"), spark.createDataFrame([("b",)], "k string"))
    assert len(kept.collect()) == 2
    assert "BroadcastHashJoin" not in kept._jdf.queryExecution().executedPlan().toString()


def test_backfill_writes_one_version_per_batch(spark, scratch):
    rows = [(1, "a", 1), (1, "a", 2), (2, "a", 3), (2, None, 4), (2, "b", 5), (3, "b", 6), (3, None, 7)]
    df = spark.createDataFrame(rows, "batch int, k string, v int")
    path = os.path.join(scratch, "t")
    commits = backfill.load_in_order(spark, df, path, ["k"], F.col("batch"), columns=["k", "v"])
    assert [(c.version, c.operation, c.source_rows, c.inserted_rows) for c in commits] == [
        (0, "WRITE", 2, 2),
        (1, "MERGE", 3, 2),
        (2, "MERGE", 2, 1),
    ]
    assert Counter(tuple(r) for r in store.read_table(spark, path).collect()) == Counter(
        [("a", 1), ("a", 2), (None, 4), ("b", 5), (None, 7)]
    )
    history = commit_log.load_history(store.read_log(spark, path)).orderBy("version").collect()
    assert [h.rows_added for h in history] == [2, 2, 1]
    # A later load continues the versions and respects the keys already stored.
    more = backfill.load_in_order(
        spark, spark.createDataFrame([(9, "b", 8), (9, "c", 9)], "batch int, k string, v int"), path, ["k"], F.col("batch"), ["k", "v"]
    )
    assert [(c.version, c.inserted_rows) for c in more] == [(3, 1)]
