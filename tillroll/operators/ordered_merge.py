"""Insert-only merges applied batch after batch, computed in one pass.

Loading batches ``b1 < b2 < ...`` one at a time with an insert-only merge
on a key inserts a row exactly when its key is NULL or its batch is the
first batch in which that key appears: the first batch holding a key
inserts all of its rows with that key, and every later batch finds the key
present. So the table that a long sequence of loads would build is one
grouped ``min`` per key and a join, with no loop over batches.

The key join is an equi-join on the key columns: adaptive execution splits
a hot key's partition, and rows with a NULL key don't enter the join. It is
always a merge join. There may be as many keys as rows, and keys that compress
well look small enough to broadcast when they would fill the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_key(keys: list[str]) -> Column:
    """True when any key column is NULL."""
    condition = F.lit(False)
    for k in keys:
        condition = condition | F.col(k).isNull()
    return condition


def spread_key(keys: list[str], columns: list[str]) -> Column:
    """Hash by which rows of one key stay together, while rows with a NULL key are spread by all their columns."""
    return F.when(null_key(keys), F.xxhash64(*columns)).otherwise(F.xxhash64(*keys))


def first_batch_rows(rows: DataFrame, keys: list[str], batch: Column, existing_keys: DataFrame | None = None) -> DataFrame:
    """Rows that ordered insert-only merges would insert, with ``_batch`` kept.

    ``batch`` orders the batches (any orderable expression, e.g. a date or
    a struct of file time and path). ``existing_keys``, if given, are keys
    already in the table before the first batch.
    """
    tagged = rows.withColumn("_batch", batch)
    keyed = tagged.filter(~null_key(keys))
    if existing_keys is not None:
        known = existing_keys.select(*keys).filter(~null_key(keys)).distinct()
        keyed = keyed.join(known.hint("merge"), keys, "left_anti")
    firsts = keyed.groupBy(*keys).agg(F.min("_batch").alias("_first_batch"))
    first = keyed.join(firsts.hint("merge"), keys).filter(F.col("_batch") == F.col("_first_batch")).select(*tagged.columns)
    return first.unionByName(tagged.filter(null_key(keys)))


def batch_counts(rows: DataFrame, kept: DataFrame, batch: Column) -> DataFrame:
    """Per batch: source rows, inserted rows and skipped rows."""
    source = rows.groupBy(batch.alias("_batch")).agg(F.count(F.lit(1)).alias("source_rows"))
    inserted = kept.groupBy("_batch").agg(F.count(F.lit(1)).alias("inserted_rows"))
    return (
        source.join(inserted, "_batch", "left")
        .na.fill(0, ["inserted_rows"])
        .withColumn("skipped_rows", F.col("source_rows") - F.col("inserted_rows"))
    )
