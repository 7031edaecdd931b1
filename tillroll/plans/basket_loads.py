"""Day-by-day loading of landed basket files into the transactions table, and taking a day back out.

Each ``d=YYYY-MM-DD`` folder below ``sales/transactions`` is one batch;
batches load in date order, insert-only on the key. The whole sequence runs
as one job (see :mod:`tillroll.sinks.backfill`), and the history still
records one version per day: the first creates the table, the rest merge.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import dir_date
from tillroll.operators.cleaning import TRANSACTION_COLUMNS, clean_transactions
from tillroll.operators.ordered_merge import first_batch_rows, null_key
from tillroll.sinks import backfill, store
from tillroll.sinks.compaction import replace_files
from tillroll.sinks.scratch import materialise
from tillroll.sources.files import read_directory
from tillroll.sources.json_lines import BASKET_FIELDS
from tillroll.sources.listing import find_files


def basket_items_with_paths(spark: SparkSession, landing_root: str) -> DataFrame:
    """Cleaned items of the ``.json`` files below ``sales/transactions``, with their file path."""
    records = read_directory(
        spark,
        f"{landing_root.rstrip('/')}/sales/transactions",
        pattern=r"\.json",
        json_fields=BASKET_FIELDS,
        keep=["path", "landed_at"],
    )
    return clean_transactions(records, keep=["path", "landed_at"])


def landing_days(spark: SparkSession, landing_root: str) -> DataFrame:
    """Dates of the folders that hold ``.json`` files, also of files without items."""
    files = find_files(spark, f"{landing_root.rstrip('/')}/sales/transactions", r"\.json")
    return files.select(dir_date(F.col("path")).alias("day")).filter("day IS NOT NULL").distinct()


def load_baskets_by_day(
    spark: SparkSession,
    landing_root: str,
    table_path: str,
    keys: tuple[str, ...] = ("date_of_purchase",),
    since: _dt.date | None = None,
) -> list[store.Commit]:
    """Load the basket files one landing day at a time, in date order, from the day ``since`` on."""
    items, days = basket_items_with_paths(spark, landing_root), landing_days(spark, landing_root)
    if since is not None:
        items, days = items.filter(dir_date(F.col("path")) >= F.lit(since)), days.filter(F.col("day") >= F.lit(since))
    return backfill.load_in_order(
        spark, items, table_path, list(keys), dir_date(F.col("path")), columns=TRANSACTION_COLUMNS, batches=days
    )


def withdraw_day(
    spark: SparkSession,
    landing_root: str,
    table_path: str,
    day: _dt.date,
    keys: tuple[str, ...] = ("date_of_purchase",),
) -> int | None:
    """Take a landing day out of a table that :func:`load_baskets_by_day` filled, as if it had never been loaded.

    The day's rows lie in files of its own, which are retired. Rows of later
    days that were left out because the day had brought their key first are
    read from the landing area again and stored in the same step. Returns
    the new version, or None if no file of the day is in the table, as after
    an earlier withdrawal. A compaction mixes the rows of several days; a day
    that it touched can't be withdrawn and raises an error.
    """
    batch = F.get_json_object("batch", "$.batch").try_cast("date") == F.lit(day)
    log = store.read_log(spark, table_path)
    mixed = log.filter("operation = 'COMPACT' AND action = 'remove'").select("file_path")
    if not log.filter(batch & (F.col("action") == "add")).join(mixed, "file_path", "left_semi").isEmpty():
        raise ValueError(f"the rows of {day} were combined with those of other days in {table_path}")
    files = store.live_files(spark, table_path).filter(batch)
    names = [r.file_path for r in files.select("file_path").collect()]
    if not names:
        return None
    keys = list(keys)
    added = store.read_table(spark, table_path).filter(F.col("_metadata.file_name").isin(names)).select(*keys)
    items = basket_items_with_paths(spark, landing_root).withColumn("_day", dir_date(F.col("path"))).filter(F.col("_day") != F.lit(day))
    freed = items.join(added.filter(~null_key(keys)).distinct(), keys, "left_semi")
    restored = materialise(spark, first_batch_rows(freed, keys, F.col("_day")).select(*TRANSACTION_COLUMNS), "restored-rows")
    return replace_files(spark, table_path, "WITHDRAW", files, restored, keys, restored.count())


def daily_restatements(spark: SparkSession, table_path: str, figures_path: str) -> DataFrame:
    """How each landing day changed the figures of the purchase dates it brought rows for.

    Works on a table that :func:`load_baskets_by_day` filled. For each landing
    day and purchase date with new rows: ``item_rows``, ``customers`` and
    ``revenue`` of the date up to then, and ``previous_revenue`` before it.
    The latest figures of every date are stored as the table ``figures_path``.
    Rows are added up per date and day first, and a customer counts on the
    day that first brought them, so the running sums see few rows.
    """
    batches = store.live_files(spark, table_path).select("file_path", F.get_json_object("batch", "$.batch").cast("date").alias("dir_date"))
    rows = store.read_table(spark, table_path).select("*", F.col("_metadata.file_name").alias("file_path"))
    dated = rows.filter("date IS NOT NULL").join(batches, "file_path")
    sums = dated.groupBy("date", "dir_date").agg(
        F.count(F.lit(1)).alias("item_rows"), F.coalesce(F.sum("price"), F.lit(0)).alias("revenue")
    )
    firsts = dated.filter("customer_id IS NOT NULL").groupBy("date", "customer_id").agg(F.min("dir_date").alias("dir_date"))
    new = firsts.groupBy("date", "dir_date").agg(F.count(F.lit(1)).alias("customers"))
    by_day = Window.partitionBy("date").orderBy("dir_date")
    history = sums.join(new, ["date", "dir_date"], "left").select(
        "dir_date",
        "date",
        *(F.coalesce(F.sum(c).over(by_day), F.lit(0)).alias(c) for c in ("item_rows", "customers", "revenue")),
        F.sum("revenue").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("previous_revenue"),
    )
    history = materialise(spark, history, "restatements")
    figures = history.groupBy("date").agg(F.max_by(F.struct("item_rows", "customers", "revenue"), "dir_date").alias("f")).select("date", "f.*")
    store.write_table(spark, figures, figures_path, ["date"])
    return history
