"""Loading many ordered batches into a keyed table in one job.

:func:`load_in_order` gives the table, and the per-batch history, that
loading each batch in turn with :func:`tillroll.sinks.store.create_or_merge`
would give, but runs one distributed job instead of one job per batch (see
:mod:`tillroll.operators.ordered_merge`). Each batch still becomes its own
version in the commit log, with its source and inserted row counts, and
its inserted rows land in their own files.

:func:`load_together` is for very many small batches, such as single landed
files. It gives the same rows and versions, but the batches share data files,
so that neither the files nor the work on the driver grow with their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.ordered_merge import first_batch_rows, spread_key
from tillroll.sinks import publish, store
from tillroll.sources import paths as fs


def _target(spark: SparkSession, path: str, keys) -> store.TableState:
    """State of the table to load into; files of another program are taken over first."""
    state = store.table_state(spark, path)
    if state.exists and state.version is None:
        store.take_over(spark, path, keys, state.schema)
        state = store.table_state(spark, path)
    return state


def _stage_input(load: publish.Load, rows: DataFrame, columns: list[str], keys, batch: Column) -> tuple[DataFrame, Observation]:
    """Write the input to the staging area, with its batch as ``_b``; also returns its key ranges.

    So the input is parsed once. Every later pass (batch list, counts, range
    sampling, the merge itself) reads that columnar copy, which also survives
    lost executors.
    """
    homeless = F.raise_error(F.concat(F.lit("a row belongs to no batch: "), F.to_json(F.struct(*rows.columns))))
    given = rows.select(*columns, F.when(batch.isNotNull(), batch).otherwise(homeless).alias("_b"))
    read = Observation(f"read_{load.id}")
    given.observe(read, F.count(F.lit(1)).alias("rows"), *store.observed_range(keys)).write.parquet(f"{load.staging}/input")
    return rows.sparkSession.read.schema(given.schema).parquet(f"{load.staging}/input"), read


def _publish(spark: SparkSession, load: publish.Load, exists: bool, entries: DataFrame, moves: list[tuple[str, str]]) -> None:
    """Make staged files part of the table and commit the log rows ``entries``."""
    table = f"{load.staging}/table"
    if not exists:
        fs.mkdirs(spark, table)
        fs.move_files(spark, [(location, f"{table}/{name}") for location, name in moves])
    publish.write_manifest(load, entries)
    if exists:
        publish.move_in(spark, load, moves)
    else:
        publish.swap_folder(spark, load, table)
    store._append_log(spark, load)
    fs.delete(spark, load.staging, recursive=True)


def _batches(rows: DataFrame, listed: DataFrame | None, late: list[str]) -> DataFrame:
    """All batches, with their rows and how many of them hold a value in each late column."""
    found = rows.groupBy("_b").agg(F.count(F.lit(1)).alias("n"), *(F.count(c).alias(f"_has_{c}") for c in late))
    if listed is not None:
        none = [F.lit(0).cast("bigint").alias(c) for c in found.columns[1:]]
        listed = listed.select(F.col(listed.columns[0]).cast(found.schema["_b"].dataType).alias("_b"), *none)
        found = found.unionByName(listed).groupBy("_b").agg(*(F.sum(c).alias(c) for c in found.columns[1:]))
    text = F.to_json(F.struct(F.col("_b").alias("batch")), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return found.withColumn("_text", text)


def load_in_order(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    keys,
    batch: Column,
    columns: list[str] | None = None,
    write_partitions: int | None = None,
    writer: str | None = None,
    writer_version: int | None = None,
    batches: DataFrame | None = None,
    late_columns: list[str] | None = None,
) -> list[store.Commit]:
    """Load ``rows`` batch by batch (ordered by ``batch``) insert-only on ``keys``.

    The first batch creates the table if it is absent; every later batch
    (and every batch, if the table exists) adds a row iff its key is NULL or
    in no earlier batch and not yet in the table. ``columns`` are the
    columns to store (default: all). ``writer``/``writer_version`` tag the
    log entries of an idempotent writer, such as a stream's batch id.
    ``batches`` lists the batches in its first column, so that one without
    rows gets its version too. ``late_columns`` join the table's schema with
    the first batch that holds a value in them. Returns one commit per
    batch, in order.
    """
    columns = list(columns or rows.columns)
    keys = list(store._check_keys(keys, columns))
    state = _target(spark, path, keys)
    base_version = 0 if state.version is None else state.version + 1
    load = publish.new_load(path, "merge" if state.exists else "create")

    staged_input, read = _stage_input(load, rows, columns, keys, batch)

    # The batches are the loads to record: one small row per batch.
    known = state.schema.fieldNames() if state.exists else []
    late = [c for c in late_columns or [] if c not in known]
    per_batch = _batches(staged_input, batches, late).orderBy("_b").collect()
    if not per_batch:
        fs.delete(spark, load.staging, recursive=True)
        return []
    index_schema = T.StructType([staged_input.schema["_b"], T.StructField("_batch_no", T.IntegerType())])
    index = spark.createDataFrame([(r._b, i) for i, r in enumerate(per_batch)], index_schema)
    numbered = staged_input.join(index, "_b").select(*columns, "_batch_no")
    schema = numbered.drop("_batch_no").schema
    existing = None
    if state.exists:
        numbered, schema = store.align_to_schema(numbered, state.schema, evolve=True, carry=["_batch_no"])
        existing = store.keys_to_compare(spark, path, keys, state.schema, read.get)
    kept = first_batch_rows(numbered, keys, F.col("_batch_no"), existing).drop("_batch_no")

    # Without a given number, adaptive execution sizes the partitions by their data.
    partitions = [write_partitions] if write_partitions else []
    output = f"{load.staging}/output"
    (
        kept.repartitionByRange(*partitions, "_batch", spread_key(keys, schema.fieldNames()))
        .select(*schema.fieldNames(), "_batch")
        .write.partitionBy("_batch")
        # Staged output is moved into the table afterwards, so the cheaper
        # committer (task output renamed straight into place) is enough.
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .parquet(output)
    )
    # File names, sizes and row counts of the staged files, from one job
    # over their metadata; nothing is listed file by file.
    staged = store.file_entries(spark.read.parquet(output), keys, "_batch").collect() if fs.list_dirs(spark, output) else []
    added: dict[int, list[tuple]] = {}
    moves = []
    for r in sorted(staged, key=lambda r: (r._batch, r.name)):
        name = f"b{r._batch:06d}-{r.name}"
        added.setdefault(r._batch, []).append((name, r.size, r.n, r.key_ranges))
        moves.append((r.location, name))

    commits, log_rows, now = [], [], store._now()
    for number, r in enumerate(per_batch):
        late = [c for c in late if not r[f"_has_{c}"]]
        known_by_now = T.StructType([f for f in schema.fields if f.name not in late])
        operation = "WRITE" if (number == 0 and not state.exists) else "MERGE"
        files = added.get(number, [])
        log_rows += store._commit_rows(
            path, base_version + number, operation, tuple(keys), r.n, files, known_by_now, writer, writer_version, now, r._text
        )
        commits.append(store.Commit(base_version + number, operation, tuple(keys), r.n, sum(n for _, _, n, _ in files)))

    _publish(spark, load, state.exists, spark.createDataFrame(log_rows, store.LOG_SCHEMA), moves)
    return commits


def load_together(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    keys,
    batch: Column,
    batches: DataFrame,
    columns: list[str] | None = None,
    writer: str | None = None,
    writer_version: int | None = None,
) -> int:
    """Load very many batches like :func:`load_in_order`, into data files that they share.

    Each batch has one row in the log (action ``commit``) with the number of
    rows it added. The files are logged with the last version, which completes
    them. Only the list of these files reaches the driver. Returns the number
    of batches.
    """
    columns = list(columns or rows.columns)
    keys = list(store._check_keys(keys, columns))
    state = _target(spark, path, keys)
    base_version = 0 if state.version is None else state.version + 1
    load = publish.new_load(path, "merge" if state.exists else "create")
    staged_input, read = _stage_input(load, rows, columns, keys, batch)

    # One small row per batch is sorted to number them.
    number = (F.row_number().over(Window.orderBy("_b")) - 1).alias("_batch_no")
    _batches(staged_input, batches, []).select("*", number).write.parquet(f"{load.staging}/batches")
    index = spark.read.parquet(f"{load.staging}/batches")
    last = index.agg(F.max_by(F.struct("_batch_no", "n"), "_batch_no").alias("last")).first().last
    if last is None:
        fs.delete(spark, load.staging, recursive=True)
        return 0
    numbered = staged_input.join(index.select("_b", "_batch_no"), "_b").select(*columns, "_batch_no")
    schema, existing = numbered.drop("_batch_no").schema, None
    if state.exists:
        numbered, schema = store.align_to_schema(numbered, state.schema, evolve=True, carry=["_batch_no"])
        existing = store.keys_to_compare(spark, path, keys, state.schema, read.get)
    kept = first_batch_rows(numbered, keys, F.col("_batch_no"), existing).select(*schema.fieldNames(), "_batch")
    kept.write.parquet(f"{load.staging}/kept")
    kept = spark.read.schema(kept.schema).parquet(f"{load.staging}/kept")

    # In key order each file holds a narrow range of keys, so that merges can leave most files out.
    output = f"{load.staging}/output"
    kept.drop("_batch").repartitionByRange(*keys, F.xxhash64(*schema.fieldNames())).write.parquet(output)
    files = store.file_entries(spark.read.schema(schema).parquet(output), keys).collect()

    now, first_operation = store._now(), "MERGE" if state.exists else "WRITE"
    added = kept.groupBy(F.col("_batch").alias("_batch_no")).agg(F.count(F.lit(1)).alias("num_records"))
    no_file = {c: F.lit(None).cast(store.LOG_SCHEMA[c].dataType) for c in ("file_path", "key_ranges")}
    loads = index.join(added, "_batch_no", "left").na.fill(0, ["num_records"]).withColumns({**no_file, "size_bytes": F.lit(0).cast("bigint")})
    entries = store.file_rows(
        loads,
        path,
        F.col("_batch_no") + F.lit(base_version).cast("bigint"),
        F.when(F.col("_batch_no") == 0, first_operation).otherwise("MERGE"),
        "commit",
        keys,
        F.col("n"),
        schema,
        now,
        writer,
        writer_version,
        F.col("_text"),
    )
    if files:
        operation = "MERGE" if last._batch_no else first_operation
        listed = [(f.name, f.size, f.n, f.key_ranges) for f in files]
        file_rows = store._commit_rows(path, base_version + last._batch_no, operation, tuple(keys), last.n, listed, schema, None, None, now)
        entries = entries.unionByName(spark.createDataFrame(file_rows, store.LOG_SCHEMA))
    _publish(spark, load, state.exists, entries, [(f.location, f.name) for f in files])
    return last._batch_no + 1
