"""Replacing some files of a stored table in one step, such as the small ones that many loads leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sinks import publish, store
from tillroll.sources import paths as fs

TARGET_BYTES = 128 << 20


def replace_files(
    spark: SparkSession, path: str, operation: str, replaced: DataFrame, rows: DataFrame, keys, source_rows: int, parts: int | None = None
) -> int:
    """Put ``rows`` in the place of some live files (log rows ``replaced``) in one step; returns the new version.

    Files that stay are moved, not copied. The replaced ones are retired and
    expire like those of any other load.
    """
    state = store.table_state(spark, path)
    version = state.version + 1
    load = publish.new_load(path, "write")
    staged = f"{load.staging}/table"
    # In key order each file holds a narrow range of keys, so that merges can leave most files out.
    order = [*keys, F.xxhash64(*rows.columns)]
    rows.repartitionByRange(*([parts] if parts else []), *order).write.parquet(staged)
    fs.delete(spark, f"{staged}/_SUCCESS")
    added = []
    for file in store._staged_files(spark, staged, keys):
        if file[2]:
            added.append(file)
        else:
            fs.delete(spark, f"{staged}/{file[0]}")
    now = store._now()
    log_rows = store._commit_rows(path, version, operation, tuple(keys), source_rows, added, state.schema, None, None, now)
    removed = store.file_rows(replaced, path, version, operation, "remove", keys, source_rows, state.schema, now)
    publish.write_manifest(load, spark.createDataFrame(log_rows, store.LOG_SCHEMA).unionByName(removed))
    gone = {r.file_path for r in replaced.select("file_path").collect()}
    names = (p.rsplit("/", 1)[-1] for p, _, _ in fs.list_files(spark, path))
    publish.swap_folder(spark, load, staged, keep=[name for name in names if name not in gone])
    store._append_log(spark, load)
    return version


def table_keys(spark: SparkSession, path: str) -> list[str]:
    """Key columns of the latest load that had any."""
    log = store.read_log(spark, path).filter(F.col("merge_key") != "")
    latest = log.agg(F.max_by("merge_key", "version")).first()[0]
    return latest.split(",") if latest else []


def compact_table(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> store.Commit | None:
    """Rewrite the table's small files as few files of about ``target_bytes``; the rows stay the same.

    A file is small below half of ``target_bytes``; with fewer than two such
    files there is nothing to do (None). Records one version of operation
    COMPACT, which inserts nothing.
    """
    state = store.table_state(spark, path)
    if not state.exists:
        raise FileNotFoundError(f"no table to compact at {path}")
    if state.version is None:
        store.take_over(spark, path, (), state.schema)
    small = store.live_files(spark, path).filter(F.col("size_bytes") < target_bytes // 2)
    found = small.agg(F.count(F.lit(1)).alias("n"), F.sum("size_bytes").alias("bytes"), F.collect_list("file_path").alias("names")).first()
    if found.n < 2:
        return None
    keys = table_keys(spark, path)
    rows = spark.read.schema(state.schema).parquet(path).filter(F.col("_metadata.file_name").isin(found.names))
    version = replace_files(spark, path, "COMPACT", small, rows, keys, 0, parts=-(-found.bytes // target_bytes))
    return store.Commit(version, "COMPACT", tuple(keys), 0, 0)
