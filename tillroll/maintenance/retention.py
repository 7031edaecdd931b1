"""History and retention for tables written by :mod:`tillroll.sinks.store`.

A stored table's storage is its data folder plus the ``retired`` and
``staging`` areas of its ``.meta`` folder. Files there that the log does
not count as live expire once retired (or, for crash leftovers, written)
longer ago than the retention period. They are only listed: deleting them is
left to the owner of the table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.maintenance import commit_log
from tillroll.sinks import store
from tillroll.sinks.scratch import materialise
from tillroll.sources import paths as fs


def history(spark: SparkSession, path: str) -> DataFrame:
    """One row per load of a stored table, newest first."""
    log = store.read_log(spark, path)
    if log is None:
        raise FileNotFoundError(f"no load history for {path}")
    return commit_log.load_history(log)


def storage_listing(spark: SparkSession, path: str) -> DataFrame:
    """Files of a stored table's data folder, retired area and staging area.

    ``file_path`` is the file's name (as the log records it) and
    ``location`` its full path.
    """
    roots = [p for p in (path, f"{store.meta_dir(path)}/retired", f"{store.meta_dir(path)}/staging") if fs.exists(spark, p)]
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(roots)
        .select(
            F.regexp_extract("path", r"([^/]*)$", 1).alias("file_path"),
            F.lit(path).alias("table_path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
            F.col("path").alias("location"),
        )
    )
    return listing


def expired_files(
    spark: SparkSession,
    path: str,
    retention_hours: int = commit_log.DEFAULT_RETENTION_HOURS,
    as_of: _dt.datetime | None = None,
) -> DataFrame:
    """Files of a stored table that are no longer needed under this retention.

    ``as_of`` defaults to now. A retired file's age counts from the load
    that retired it.
    """
    log = store.read_log(spark, path)
    if log is None:
        raise FileNotFoundError(f"no load history for {path}")
    log = log.filter(F.col("action").isin("add", "remove"))
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc)
    listing = storage_listing(spark, path)
    expired = commit_log.expired_files(log, listing.drop("location"), retention_hours, as_of)
    # Files in the data folder hold rows of the table, logged or not; only the other areas can expire.
    away = F.col("location").contains(f"/{store.meta_dir(path).rsplit('/', 1)[-1]}/")
    # Staged files of one name may lie in several folders.
    return expired.join(listing.filter(away).select("file_path", "location"), "file_path").dropDuplicates(["location"])


def list_expired(
    spark: SparkSession,
    path: str,
    retention_hours: int = commit_log.DEFAULT_RETENTION_HOURS,
    as_of: _dt.datetime | None = None,
) -> DataFrame:
    """The expired files of a stored table, as a stored list that stays the same while they are deleted.

    Only files of the table's own retired and staging areas can expire, never
    live data. ``location`` is each file's full path. Nothing is deleted here.
    """
    return materialise(spark, expired_files(spark, path, retention_hours, as_of), "expired-files")
