"""Keyed Parquet tables with a commit log: create, replace, insert-only merge.

A stored table is an ordinary Parquet directory at ``path`` that any Spark
reader can open (with ``mergeSchema`` once columns were added). Its
bookkeeping lives in the sibling folder ``path + ".meta"``:

* ``log/``      the commit log, one row per file action, in the same shape
                as a lake commit log (``table_path, version, committed_at,
                operation, merge_key, source_rows, action, file_path,
                size_bytes, num_records``) plus ``table_schema``, the
                optional ``writer``/``writer_version`` of an idempotent
                writer such as a stream, ``key_ranges``, the smallest and
                largest value of each key column in the file, and ``batch``,
                what an ordered load applied (JSON). A load without files of
                its own has a row with the action ``commit``, whose
                ``num_records`` says how many rows it added to shared files;
* ``pending/``  the log rows of a load that is changing the table right now
                (see :mod:`tillroll.sinks.publish`);
* ``staging/``  new data files, written completely before they become part
                of the table;
* ``retired/``  data files replaced by a later load, kept until retention
                expires.

A create or replace puts a complete folder in place by renaming it, so a
reader sees the old table or the new one, never a mix. A merge moves the
files with its new rows into the folder. A load that stops on the way is
finished or undone by the next one. A table that another program wrote is
taken over by the first merge, which records its files as version 0.

One writer per table is assumed; readers may see a merge in progress.
"""

from __future__ import annotations

import datetime as _dt
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.ordered_merge import spread_key
from tillroll.sinks import publish
from tillroll.sinks.publish import log_dir, meta_dir
from tillroll.sources import paths as fs

LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_path", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("operation", T.StringType()),
        T.StructField("merge_key", T.StringType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("num_records", T.LongType()),
        T.StructField("table_schema", T.StringType()),
        T.StructField("writer", T.StringType()),
        T.StructField("writer_version", T.LongType()),
        T.StructField("key_ranges", T.MapType(T.StringType(), T.StructType([T.StructField("low", T.StringType()), T.StructField("high", T.StringType())]))),
        T.StructField("batch", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Commit:
    """Outcome of one load."""

    version: int
    operation: str
    keys: tuple[str, ...]
    source_rows: int
    inserted_rows: int


def _check_keys(keys, columns: list[str]) -> tuple[str, ...]:
    if isinstance(keys, str):
        keys = [keys]
    keys = tuple(keys or ())
    if not keys:
        raise ValueError("a keyed table needs at least one key column")
    missing = [k for k in keys if k not in columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in the data {columns}")
    return keys


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """The commit log of a stored table, or None if it has none."""
    if not fs.is_dir(spark, log_dir(path)) or not fs.list_files(spark, log_dir(path)):
        return None
    return spark.read.schema(LOG_SCHEMA).parquet(log_dir(path))


def _log_summary(spark: SparkSession, path: str) -> tuple[int | None, str | None]:
    """Latest version and its table schema (JSON), from the log."""
    log = read_log(spark, path)
    if log is None:
        return None, None
    row = log.groupBy().agg(F.max_by("table_schema", "version").alias("schema"), F.max("version").alias("v")).first()
    return (None if row.v is None else int(row.v)), row.schema


def table_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` holds a stored table (with a log or readable Parquet)."""
    if not fs.exists(spark, path):
        return False
    if _log_summary(spark, path)[0] is not None:
        return True
    if fs.is_empty_dir(spark, path):
        return False
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as error:
        raise ValueError(f"{path} is not empty and is not a readable table: {error}") from error


def table_schema(spark: SparkSession, path: str) -> T.StructType:
    """Current schema of a stored table: from its log, else from its files."""
    _, schema_json = _log_summary(spark, path)
    if schema_json:
        return T.StructType.fromJson(json.loads(schema_json))
    return spark.read.option("mergeSchema", "true").parquet(path).schema


@dataclass(frozen=True)
class TableState:
    """What a load needs to know about its target, read once."""

    exists: bool
    version: int | None
    schema: T.StructType | None


def table_state(spark: SparkSession, path: str) -> TableState:
    """Existence, latest version and schema of a stored table, from one log read.

    What a stopped load left half done is put right first.
    """
    publish.recover(spark, path)
    version, schema_json = _log_summary(spark, path)
    if version is not None:
        return TableState(True, version, T.StructType.fromJson(json.loads(schema_json)))
    if not table_exists(spark, path):
        return TableState(False, None, None)
    return TableState(True, None, spark.read.option("mergeSchema", "true").parquet(path).schema)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a stored table, in its current schema.

    If its folder is missing because a replacement stopped half way, that is
    put right first.
    """
    if not fs.exists(spark, path):
        publish.recover(spark, path)
    if not fs.exists(spark, path):
        raise FileNotFoundError(f"table path does not exist: {path}")
    return spark.read.schema(table_schema(spark, path)).parquet(path)


def _key_ranges(keys) -> Column:
    """Smallest and largest value of each key column as text."""
    pairs = [
        c
        for k in keys
        for c in (F.lit(k), F.struct(F.min(k).cast("string").alias("low"), F.max(k).cast("string").alias("high")))
    ]
    return F.create_map(*pairs) if pairs else F.lit(None).cast(LOG_SCHEMA["key_ranges"].dataType)


def file_entries(rows: DataFrame, keys, *group: str) -> DataFrame:
    """Name, size, row count and key ranges of each data file that ``rows`` is read from."""
    return rows.groupBy(
        *group,
        F.col("_metadata.file_path").alias("location"),
        F.col("_metadata.file_name").alias("name"),
    ).agg(
        # For the smallest and largest text alone, Spark would sort all rows of a
        # file. Next to a set it keeps one entry per file in a hash table.
        F.collect_set("_metadata.file_size")[0].alias("size"),
        F.count(F.lit(1)).alias("n"),
        _key_ranges(keys).alias("key_ranges"),
    )


def _staged_files(spark: SparkSession, folder: str, keys) -> list[tuple]:
    """(file name, size, rows, key ranges) of the data files that a load staged."""
    counted = {r.name: r for r in file_entries(spark.read.parquet(folder), keys).collect()}
    return [
        (name, size, counted[name].n if name in counted else 0, counted[name].key_ranges if name in counted else None)
        for name, size in ((p.rsplit("/", 1)[-1], size) for p, size, _ in fs.list_files(spark, folder))
        if name.startswith("part-")
    ]


def _append_log(spark: SparkSession, load: publish.Load) -> None:
    """Commit a load whose files are in place."""
    publish.log_manifest(spark, load)
    fs.delete(spark, load.manifest, recursive=True)


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def _commit_rows(
    path: str,
    version: int,
    operation: str,
    keys: tuple[str, ...],
    source_rows: int,
    added: list[tuple],
    schema: T.StructType,
    writer: str | None,
    writer_version: int | None,
    now: _dt.datetime,
    batch: str | None = None,
) -> list[tuple]:
    """Log rows of one load, one per added file; a load without files has one row too (action ``commit``)."""
    files = [("add", *file) for file in added] or [("commit", None, 0, 0, None)]
    return [
        (path, version, now, operation, ",".join(keys), source_rows, *file, schema.json(), writer, writer_version, ranges, batch)
        for *file, ranges in files
    ]


def live_files(spark: SparkSession, path: str) -> DataFrame:
    """Log rows of the files that make up the table now (added and never removed)."""
    log = read_log(spark, path)
    removed = log.filter(F.col("action") == "remove").select("file_path")
    return log.filter(F.col("action") == "add").join(removed, "file_path", "left_anti").dropDuplicates(["file_path"])


def file_rows(
    files: DataFrame,
    path: str,
    version: int | Column,
    operation: str | Column,
    action: str,
    keys,
    source_rows: int | Column,
    schema: T.StructType,
    now,
    writer: str | None = None,
    writer_version: int | None = None,
    batch: Column | None = None,
) -> DataFrame:
    """Log rows for many files or loads (``file_path``, ``size_bytes``, ``num_records``, ``key_ranges``), built by Spark."""
    shared = {
        "table_path": path,
        "version": version,
        "committed_at": now,
        "operation": operation,
        "merge_key": ",".join(keys),
        "source_rows": source_rows,
        "action": action,
        "table_schema": schema.json(),
        "writer": writer,
        "writer_version": writer_version,
        "batch": batch,
    }
    typed = {c: (v if isinstance(v, Column) else F.lit(v)).cast(LOG_SCHEMA[c].dataType) for c, v in shared.items()}
    return files.withColumns(typed).select(*LOG_SCHEMA.fieldNames())


def take_over(spark: SparkSession, path: str, keys, schema: T.StructType) -> None:
    """Record the files of a table that another program wrote as its version 0."""
    rows = spark.read.schema(schema).parquet(path)
    files = file_entries(rows, keys).withColumnsRenamed({"name": "file_path", "size": "size_bytes", "n": "num_records"})
    load = publish.new_load(path, "record")
    publish.write_manifest(load, file_rows(files, path, 0, "WRITE", "add", keys, rows.count(), schema, _now()))
    _append_log(spark, load)


def write_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    keys=None,
    writer: str | None = None,
    writer_version: int | None = None,
    state: TableState | None = None,
) -> Commit:
    """Create or replace a stored table with ``df``'s rows and schema (operation WRITE).

    The data is staged completely before the path changes. A replaced
    directory is kept under ``retired/`` until retention expires.
    """
    keys = tuple(keys) if keys else ()
    if keys:
        keys = _check_keys(keys, df.columns)
    state = state or table_state(spark, path)
    if state.exists and state.version is None:
        take_over(spark, path, (), state.schema)
        state = table_state(spark, path)
    version = 0 if state.version is None else state.version + 1
    load = publish.new_load(path, "write")
    staged = f"{load.staging}/table"
    observed = Observation(f"write_{load.id}")
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.parquet(staged)
    fs.delete(spark, f"{staged}/_SUCCESS")
    source_rows = int(observed.get["rows"])
    added = _staged_files(spark, staged, keys)
    now = _now()
    entries = spark.createDataFrame(
        _commit_rows(path, version, "WRITE", keys, source_rows, added, df.schema, writer, writer_version, now), LOG_SCHEMA
    )
    if state.exists:
        entries = entries.unionByName(file_rows(live_files(spark, path), path, version, "WRITE", "remove", keys, source_rows, df.schema, now))
    publish.write_manifest(load, entries)
    publish.swap_folder(spark, load, staged)
    _append_log(spark, load)
    return Commit(version, "WRITE", keys, source_rows, source_rows)


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def castable(source: T.DataType, target: T.DataType) -> bool:
    """Whether a source column may be stored under the target's type without losing its meaning."""
    if source == target or isinstance(source, T.NullType):
        return True
    if isinstance(target, T.StringType):
        return not isinstance(source, (T.StructType, T.ArrayType, T.MapType, T.BinaryType))
    if isinstance(source, _NUMERIC) and isinstance(target, _NUMERIC):
        return True
    if isinstance(source, (T.DateType, T.TimestampType, T.TimestampNTZType)) and isinstance(
        target, (T.DateType, T.TimestampType, T.TimestampNTZType)
    ):
        return True
    if isinstance(source, T.ArrayType) and isinstance(target, T.ArrayType):
        return castable(source.elementType, target.elementType)
    if isinstance(source, T.StructType) and isinstance(target, T.StructType):
        target_fields = {f.name: f.dataType for f in target.fields}
        return all(castable(f.dataType, target_fields[f.name]) for f in source.fields if f.name in target_fields)
    return False


def _stored_as(field: T.StructField, source: T.DataType) -> Column:
    """A source column in the table's type; a number that the type can't hold exactly is an error."""
    value = F.col(field.name)
    if source == field.dataType or not isinstance(field.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return value.cast(field.dataType)
    stored = value.try_cast(field.dataType)
    changed = F.concat(F.lit(f"{field.name} holds a value that {field.dataType.simpleString()} can't: "), value.cast("string"))
    return F.when(value.isNull() | (stored.cast(source) == value), stored).otherwise(F.raise_error(changed).cast(field.dataType))


def align_to_schema(
    df: DataFrame, target: T.StructType, evolve: bool, carry: list[str] | None = None
) -> tuple[DataFrame, T.StructType]:
    """Match ``df`` to a table schema by column name.

    Shared columns take the target's type (an incompatible type raises
    before anything is written); target columns the source lacks are NULL;
    source columns the target lacks are appended when ``evolve`` is set
    and rejected otherwise. ``carry`` columns pass through unchanged after
    the table's columns. Returns the aligned rows and the new schema.
    """
    carry = list(carry or [])
    source = {f.name: f.dataType for f in df.schema.fields if f.name not in carry}
    problems = [
        f"{f.name}: {source[f.name].simpleString()} cannot be stored as {f.dataType.simpleString()}"
        for f in target.fields
        if f.name in source and not castable(source[f.name], f.dataType)
    ]
    if problems:
        raise TypeError("incompatible column types: " + "; ".join(problems))
    extra = [f for f in df.schema.fields if f.name not in {t.name for t in target.fields} and f.name not in carry]
    if extra and not evolve:
        raise ValueError(f"columns {[f.name for f in extra]} are not in the table; merge with schema evolution to add them")
    columns = [
        (_stored_as(f, source[f.name]) if f.name in source else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in target.fields
    ] + [F.col(f.name) for f in extra]
    schema = T.StructType(list(target.fields) + [T.StructField(f.name, f.dataType, True) for f in extra])
    return df.select(*columns, *carry), schema


def observed_range(keys) -> list[Column]:
    """Metrics for an Observation: the smallest and largest value of each key column, as text."""
    return [f(k).cast("string").alias(f"{end}_{i}") for i, k in enumerate(keys) for end, f in (("low", F.min), ("high", F.max))]


def keys_to_compare(spark: SparkSession, path: str, keys, schema: T.StructType, metrics: dict) -> DataFrame:
    """Key columns of the table's files that may hold a key of the source.

    ``metrics`` come from :func:`observed_range`. Files whose key range lies
    outside the source's are not opened; files without a recorded range are.
    """
    # A key column without any value in the source matches nothing.
    may_match = F.lit(all(metrics[f"low_{i}"] is not None for i in range(len(keys))))
    for i, key in enumerate(keys):
        low, high = (F.lit(metrics[f"{end}_{i}"]).cast(schema[key].dataType) for end in ("low", "high"))
        held = F.col("key_ranges")[key]
        apart = (held["low"].cast(schema[key].dataType) > high) | (held["high"].cast(schema[key].dataType) < low)
        may_match &= ~F.coalesce(apart, F.lit(False))
    names = [r.file_path for r in live_files(spark, path).filter(may_match).select("file_path").collect()]
    return spark.read.schema(schema).parquet(path).filter(F.col("_metadata.file_name").isin(names)).select(*keys)


def merge_insert_only(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    keys,
    evolve_schema: bool = False,
    writer: str | None = None,
    writer_version: int | None = None,
    state: TableState | None = None,
) -> Commit:
    """Insert the source rows whose key the table lacks (operation MERGE).

    A row is inserted if any key column is NULL or its key equals no key of
    the table; existing rows never change, and the source is not
    deduplicated, so all rows sharing a new key are inserted. The source is
    read once, into staging. The join reads only the key columns of files
    whose keys can match.
    """
    keys = _check_keys(keys, df.columns)
    state = state or table_state(spark, path)
    if not state.exists:
        raise FileNotFoundError(f"no table to merge into at {path}")
    target_schema = state.schema
    missing = [k for k in keys if k not in target_schema.fieldNames()]
    if missing:
        raise ValueError(f"key columns {missing} are not in the table at {path}")
    if state.version is None:
        take_over(spark, path, keys, target_schema)
    version = 1 if state.version is None else state.version + 1
    aligned, schema = align_to_schema(df, target_schema, evolve_schema)

    load = publish.new_load(path, "merge")
    read, kept = Observation(f"read_{load.id}"), Observation(f"kept_{load.id}")
    aligned.observe(read, F.count(F.lit(1)).alias("rows"), *observed_range(keys)).write.parquet(f"{load.staging}/source")
    source = spark.read.schema(schema).parquet(f"{load.staging}/source")
    # A left anti join keeps NULL-key rows (they match nothing) in one scan
    # of the source; adaptive execution splits a skewed key partition.
    inserted = source.join(keys_to_compare(spark, path, keys, target_schema, read.get), list(keys), "left_anti")
    inserted = inserted.select(*schema.fieldNames()).observe(kept, F.count(F.lit(1)).alias("rows"))
    inserted.repartition(spread_key(list(keys), inserted.columns)).write.parquet(f"{load.staging}/new")
    source_rows, new_rows = int(read.get["rows"]), int(kept.get["rows"])
    added = [f for f in _staged_files(spark, f"{load.staging}/new", keys) if f[2]] if new_rows else []
    rows = _commit_rows(path, version, "MERGE", keys, source_rows, added, schema, writer, writer_version, _now())
    publish.write_manifest(load, spark.createDataFrame(rows, LOG_SCHEMA))
    publish.move_in(spark, load, [(f"{load.staging}/new/{name}", name) for name, *_ in added])
    _append_log(spark, load)
    fs.delete(spark, load.staging, recursive=True)
    return Commit(version, "MERGE", keys, source_rows, new_rows)


def create_or_merge(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    keys,
    evolve_schema: bool = True,
    writer: str | None = None,
    writer_version: int | None = None,
) -> Commit:
    """Create the table if absent, else merge insert-only; one log entry per load.

    The key is checked before anything is written, and a non-empty path
    that is not a readable table is refused.
    """
    keys = _check_keys(keys, df.columns)
    state = table_state(spark, path)
    if state.exists:
        return merge_insert_only(spark, df, path, keys, evolve_schema, writer, writer_version, state)
    return write_table(spark, df, path, keys, writer, writer_version, state)


def committed_writer_versions(spark: SparkSession, path: str, writer: str) -> set[int]:
    """Versions of an idempotent writer (e.g. stream batches) already committed."""
    log = read_log(spark, path)
    if log is None:
        return set()
    rows = log.filter(F.col("writer") == writer).select("writer_version").distinct().collect()
    return {int(r.writer_version) for r in rows}


def is_committed(spark: SparkSession, path: str, writer: str, writer_version: int) -> bool:
    """Whether an idempotent writer's version is already in the log.

    The equality filters reach the Parquet scan, whose statistics skip the
    log files that cannot hold the pair, so the check stays cheap as the
    log grows.
    """
    log = read_log(spark, path)
    if log is None:
        return False
    hit = log.filter((F.col("writer") == writer) & (F.col("writer_version") == writer_version)).limit(1)
    return not hit.isEmpty()
