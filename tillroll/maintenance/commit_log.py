"""Reports over a table commit log and a storage listing.

A commit log has one row per file action: ``table_path, version,
committed_at, operation, merge_key, source_rows, action ('add' or
'remove'), file_path, size_bytes, num_records``. A storage listing has
``file_path, table_path, size_bytes, modified_at``. Rows repeated exactly in
a log count once. A file is *live* in a table if some row adds it and no
row removes it.

All reports are aggregations keyed by table and file or by table and
version; none assumes that a log or a listing fits on one machine.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOG_COLUMNS = [
    "table_path",
    "version",
    "committed_at",
    "operation",
    "merge_key",
    "source_rows",
    "action",
    "file_path",
    "size_bytes",
    "num_records",
]

DEFAULT_RETENTION_HOURS = 168


def distinct_log(log: DataFrame) -> DataFrame:
    """The log with exact repeats removed."""
    return log.select(*LOG_COLUMNS).dropDuplicates()


def load_history(log: DataFrame) -> DataFrame:
    """One row per table and version, newest first within each table.

    ``files_added``/``files_removed`` count distinct file paths;
    ``rows_added``/``bytes_added`` sum the added files (0 if none). A merge
    that inserted nothing keeps its row with ``rows_added`` 0, and so does a
    compaction, whose files hold rows that were there before. Where loads share
    files, each has a row with the action ``commit`` that counts its own rows.
    """
    rows = distinct_log(log)
    is_add = F.col("action") == "add"
    is_new = is_add & (F.col("operation") != "COMPACT")
    committed = F.max(F.when(F.col("action") == "commit", F.col("num_records")))
    return (
        rows.groupBy("table_path", "version")
        .agg(
            F.min("committed_at").alias("committed_at"),
            F.min("operation").alias("operation"),
            F.min("merge_key").alias("merge_key"),
            F.min("source_rows").alias("source_rows"),
            F.count_distinct(F.when(is_add, F.col("file_path"))).alias("files_added"),
            F.count_distinct(F.when(F.col("action") == "remove", F.col("file_path"))).alias("files_removed"),
            F.coalesce(committed, F.sum(F.when(is_new, F.col("num_records"))), F.lit(0)).cast("bigint").alias("rows_added"),
            F.coalesce(F.sum(F.when(is_add, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes_added"),
        )
        .orderBy("table_path", F.desc("version"))
    )


def file_lifetimes(log: DataFrame) -> DataFrame:
    """Per table and file: first add version and its row, first remove version and time."""
    rows = distinct_log(log)
    is_add = F.col("action") == "add"
    is_remove = F.col("action") == "remove"
    add_order = F.when(is_add, F.struct(F.col("version"), F.col("committed_at")))
    return (
        rows.groupBy("table_path", "file_path")
        .agg(
            F.min(F.when(is_add, F.col("version"))).alias("added_version"),
            F.min_by(F.when(is_add, F.col("num_records")), add_order).alias("num_records"),
            F.min_by(F.when(is_add, F.col("size_bytes")), add_order).alias("size_bytes"),
            F.min(F.when(is_remove, F.col("version"))).alias("removed_version"),
            F.min_by(F.when(is_remove, F.col("committed_at")), F.when(is_remove, F.col("version"))).alias("removed_at"),
        )
    )


def live_files(log: DataFrame, storage: DataFrame | None = None) -> DataFrame:
    """Files of each table's current version, flagged ``present`` if storage lists them."""
    lifetimes = file_lifetimes(log).filter(F.col("added_version").isNotNull() & F.col("removed_version").isNull())
    live = lifetimes.select("table_path", "file_path", "added_version", "num_records", "size_bytes")
    if storage is None:
        return live.withColumn("present", F.lit(None).cast("boolean"))
    listed = storage.select(F.col("file_path").alias("_listed")).distinct()
    return live.join(listed, live["file_path"] == listed["_listed"], "left").select(
        "table_path",
        "file_path",
        "added_version",
        "num_records",
        "size_bytes",
        F.col("_listed").isNotNull().alias("present"),
    )


def table_growth(log: DataFrame) -> DataFrame:
    """Live files, rows and bytes of each table after every version in the log.

    Each file contributes +1 at the version that adds it and -1 at the
    version that removes it; a running sum over the table's versions gives
    the live set without joining every version to every file.
    """
    lifetimes = file_lifetimes(log).filter(F.col("added_version").isNotNull())
    counted = lifetimes.filter(
        F.col("removed_version").isNull() | (F.col("removed_version") > F.col("added_version"))
    )
    plus = counted.select(
        "table_path",
        F.col("added_version").alias("version"),
        F.lit(1).alias("files"),
        F.col("num_records").alias("rows"),
        F.col("size_bytes").alias("bytes"),
    )
    minus = counted.filter(F.col("removed_version").isNotNull()).select(
        "table_path",
        F.col("removed_version").alias("version"),
        F.lit(-1).alias("files"),
        (-F.col("num_records")).alias("rows"),
        (-F.col("size_bytes")).alias("bytes"),
    )
    deltas = plus.unionByName(minus).groupBy("table_path", "version").agg(
        F.sum("files").alias("files"), F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes")
    )
    versions = distinct_log(log).select("table_path", "version").distinct()
    per_version = versions.join(deltas, ["table_path", "version"], "left").na.fill(0, ["files", "rows", "bytes"])
    running = Window.partitionBy("table_path").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    return per_version.select(
        "table_path",
        "version",
        F.sum("files").over(running).cast("bigint").alias("live_files"),
        F.sum("rows").over(running).cast("bigint").alias("live_rows"),
        F.sum("bytes").over(running).cast("bigint").alias("live_bytes"),
    )


def noop_merge_report(log: DataFrame) -> DataFrame:
    """Per table: merges, merges that inserted no row, and live files (empty ones apart)."""
    history = load_history(log)
    merges = history.groupBy("table_path").agg(
        F.count(F.when(F.col("operation") == "MERGE", True)).alias("merges"),
        F.count(F.when((F.col("operation") == "MERGE") & (F.col("rows_added") == 0), True)).alias("noop_merges"),
    )
    live = live_files(log).groupBy("table_path").agg(
        F.count(F.when(F.col("num_records") == 0, True)).alias("live_empty_files"),
        F.count(F.lit(1)).alias("live_files"),
    )
    tables = distinct_log(log).select("table_path").distinct()
    return (
        tables.join(merges, "table_path", "left")
        .join(live, "table_path", "left")
        .na.fill(0, ["merges", "noop_merges", "live_empty_files", "live_files"])
        .select(
            "table_path",
            F.col("merges").cast("bigint"),
            F.col("noop_merges").cast("bigint"),
            F.col("live_empty_files").cast("bigint"),
            F.col("live_files").cast("bigint"),
        )
    )


def latest_commit_time(log: DataFrame):
    """The latest ``committed_at`` of a log, as a Column (scalar subquery)."""
    return log.select(F.max("committed_at")).scalar()


def expired_files(
    log: DataFrame,
    storage: DataFrame,
    retention_hours: int = DEFAULT_RETENTION_HOURS,
    as_of: _dt.datetime | None = None,
) -> DataFrame:
    """Stored files a vacuum with the given retention would delete.

    A listed file that is not live expires if the log removed it at or
    before ``as_of`` minus the retention (``reason`` 'retired', ``since`` the
    first removing commit), or if no log row names it and it was written at
    or before that cutoff ('untracked', ``since`` its modification time).
    ``as_of`` defaults to the latest commit in the log.
    """
    reference = F.lit(as_of).cast("timestamp") if as_of is not None else latest_commit_time(log)
    cutoff = reference - F.make_interval(hours=F.lit(retention_hours))
    lifetimes = file_lifetimes(log).select(
        F.col("file_path").alias("_logged"),
        (F.col("added_version").isNotNull() & F.col("removed_version").isNull()).alias("_live"),
        "removed_at",
    )
    # A path logged under several tables counts as live if live in any.
    per_file = lifetimes.groupBy("_logged").agg(
        F.max(F.col("_live").cast("int")).alias("_live"), F.min("removed_at").alias("removed_at")
    )
    joined = storage.join(per_file, storage["file_path"] == per_file["_logged"], "left")
    retired = (F.col("_live") == 0) & F.col("removed_at").isNotNull() & (F.col("removed_at") <= cutoff)
    untracked = F.col("_logged").isNull() & (F.col("modified_at") <= cutoff)
    return joined.filter(retired | untracked).select(
        "file_path",
        "table_path",
        "size_bytes",
        F.when(retired, F.lit("retired")).otherwise(F.lit("untracked")).alias("reason"),
        F.when(retired, F.col("removed_at")).otherwise(F.col("modified_at")).alias("since"),
    )


def kept_files(
    log: DataFrame,
    storage: DataFrame,
    retention_hours: int = DEFAULT_RETENTION_HOURS,
    as_of: _dt.datetime | None = None,
) -> DataFrame:
    """The storage listing without the files :func:`expired_files` selects."""
    expired = expired_files(log, storage, retention_hours, as_of).select(F.col("file_path").alias("_expired"))
    return storage.join(expired, storage["file_path"] == expired["_expired"], "left_anti").select(
        "file_path", "table_path", "size_bytes", "modified_at"
    )


def table_log_audit(log: DataFrame, storage: DataFrame) -> DataFrame:
    """Issues per table: repeated rows, version gaps, clock going back, missing and untracked files."""
    raw = log.select(*LOG_COLUMNS)
    repeated = (
        raw.groupBy(*LOG_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("table_path")
        .agg(F.sum(F.col("n") - 1).alias("count"))
        .select("table_path", F.lit("repeated_row").alias("issue"), "count")
    )
    versions = distinct_log(log).groupBy("table_path", "version").agg(F.min("committed_at").alias("committed_at"))
    gaps = (
        versions.groupBy("table_path")
        .agg((F.max("version") + 1 - F.count_distinct("version")).alias("count"))
        .select("table_path", F.lit("version_gap").alias("issue"), "count")
    )
    previous = Window.partitionBy("table_path").orderBy("version")
    backwards = (
        versions.withColumn("_previous", F.lag("committed_at").over(previous))
        .groupBy("table_path")
        .agg(F.count(F.when(F.col("committed_at") < F.col("_previous"), True)).alias("count"))
        .select("table_path", F.lit("time_backwards").alias("issue"), "count")
    )
    missing = (
        live_files(log, storage)
        .groupBy("table_path")
        .agg(F.count(F.when(~F.col("present"), True)).alias("count"))
        .select("table_path", F.lit("missing_file").alias("issue"), "count")
    )
    logged = distinct_log(log).select("table_path", "file_path").distinct()
    untracked = (
        storage.select("table_path", "file_path")
        .join(logged, ["table_path", "file_path"], "left_anti")
        .groupBy("table_path")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("table_path", F.lit("untracked_file").alias("issue"), "count")
    )
    issues = repeated.unionByName(gaps).unionByName(backwards).unionByName(missing).unionByName(untracked)
    return issues.filter(F.col("count") > 0).select("table_path", "issue", F.col("count").cast("bigint"))


def schema_changes(schemas: DataFrame, log: DataFrame) -> DataFrame:
    """Columns whose presence or type differs from the table's previous recorded schema.

    ``schemas`` has one row per ``table_path``, ``version`` and
    ``column_name`` with its ``data_type``, for the versions that set a
    schema. ``operation`` is that of the version in the ``log``. A merge may
    only add columns: ``allowed`` is false where it did anything else.
    """
    columns = schemas.select("table_path", "version", "column_name", "data_type").dropDuplicates(["table_path", "version", "column_name"])
    in_order = Window.partitionBy("table_path").orderBy("version")
    versions = columns.select("table_path", "version").distinct()
    versions = versions.withColumn("_next", F.lead("version").over(in_order)).withColumn("_first", F.min("version").over(in_order))
    known = columns.join(versions, ["table_path", "version"])
    new = known.filter(F.col("version") > F.col("_first")).select("table_path", "version", "column_name", F.col("data_type").alias("new_type"))
    old = known.filter(F.col("_next").isNotNull()).select("table_path", F.col("_next").alias("version"), "column_name", F.col("data_type").alias("old_type"))
    changed = old.join(new, ["table_path", "version", "column_name"], "full").filter(~F.col("old_type").eqNullSafe(F.col("new_type")))
    operations = log.groupBy("table_path", "version").agg(F.min("operation").alias("operation"))
    change = F.when(F.col("old_type").isNull(), "added").when(F.col("new_type").isNull(), "removed").otherwise("retyped")
    return (
        changed.withColumn("change", change)
        .join(operations, ["table_path", "version"], "left")
        .withColumn("allowed", (F.col("change") == "added") | ~F.col("operation").eqNullSafe(F.lit("MERGE")))
        .select("table_path", "version", "column_name", "change", "old_type", "new_type", "operation", "allowed")
    )


#: Versions are numbered below two to this power.
_VERSION_BITS = 40


def _blocks_of_range(begin: Column, end: Column) -> Column:
    """The few aligned blocks of 1, 2, 4, ... versions that make up ``begin`` to ``end`` (exclusive)."""

    def at_size(bits: Column) -> Column:
        size = F.pow(F.lit(2), bits).cast("long")
        first, last = F.ceil(begin / size), F.floor(end / size)
        blocks = F.array(F.when(first % 2 == 1, first), F.when(last % 2 == 1, last - 1))
        return F.when(first < last, F.transform(F.array_distinct(F.array_compact(blocks)), lambda b: F.struct(bits.alias("bits"), b.alias("block"))))

    sizes = F.sequence(F.lit(0), F.lit(_VERSION_BITS))
    return F.flatten(F.array_compact(F.transform(sizes, at_size)))


def restorable_versions(log: DataFrame, storage: DataFrame, retention_hours: int = DEFAULT_RETENTION_HOURS) -> DataFrame:
    """Per table and version: the files it needs, how many storage lacks, and until when it can be restored.

    A version needs the files added by then and removed at none of the
    versions up to it. ``restorable_until`` is when the first needed file may
    be deleted: the earliest commit that removed one, plus the retention.
    A file is needed for a range of versions. The ranges are cut into aligned
    blocks, so that versions find them by equality, not by comparing every
    version with every file.
    """
    rows = distinct_log(log)
    is_remove = F.col("action") == "remove"
    files = rows.groupBy("table_path", "file_path").agg(
        F.min(F.when(F.col("action") == "add", F.col("version"))).alias("_from"),
        F.min(F.when(is_remove, F.col("version"))).alias("_removed"),
        F.min(F.when(is_remove, F.col("committed_at"))).alias("_removed_at"),
    )
    listed = storage.select(F.col("file_path").alias("_listed")).distinct()
    files = files.join(listed, files["file_path"] == listed["_listed"], "left")
    needed = files.select(
        "table_path",
        F.explode(_blocks_of_range(F.col("_from"), F.coalesce("_removed", F.lit(1 << _VERSION_BITS)))).alias("_at"),
        "_removed_at",
        F.col("_listed").isNull().cast("int").alias("_missing"),
    )
    per_block = needed.groupBy("table_path", "_at").agg(
        F.count(F.lit(1)).alias("_files"), F.sum("_missing").alias("_missing"), F.min("_removed_at").alias("_removed_at")
    )
    sizes = F.sequence(F.lit(0), F.lit(_VERSION_BITS))
    around = F.transform(sizes, lambda bits: F.struct(bits.alias("bits"), F.floor(F.col("version") / F.pow(F.lit(2), bits)).alias("block")))
    versions = rows.select("table_path", "version").distinct().withColumn("_at", F.explode(around))
    found = (
        versions.join(per_block, ["table_path", "_at"], "left")
        .groupBy("table_path", "version")
        .agg(
            F.coalesce(F.sum("_files"), F.lit(0)).alias("needed_files"),
            F.coalesce(F.sum("_missing"), F.lit(0)).alias("missing_files"),
            F.min("_removed_at").alias("_removed_at"),
        )
    )
    restorable = F.col("missing_files") == 0
    until = F.col("_removed_at") + F.make_interval(hours=F.lit(retention_hours))
    return found.select("table_path", "version", "needed_files", "missing_files", restorable.alias("restorable"), F.when(restorable, until).alias("restorable_until"))
