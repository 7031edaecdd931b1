"""Streaming ingest of basket files as they land.

The basket folder is a Structured Streaming file source read as text (one
row per line, with the file's path and modification time). Each
micro-batch is applied with ``foreachBatch``:

* lines that are not one JSON object go to a quarantine table, keyed by
  file and line text so a replayed batch adds nothing twice;
* the batch's items are merged insert-only into the transactions table
  file by file, in landing order (time, then path), each file recorded as
  its own version, computed in one pass for the whole batch, whose landed
  files share data files (:func:`tillroll.sinks.backfill.load_together`);
* every version carries the stream's id and the batch id, and a batch
  whose id is already in the log is skipped, so a batch replayed after a
  failure is applied exactly once.

The streaming checkpoint records which files were read; restarting with
the same checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.cleaning import TRANSACTION_COLUMNS, clean_basket_lines
from tillroll.sinks import backfill, store
from tillroll.sources.json_lines import corrupt_lines


def basket_line_stream(spark: SparkSession, basket_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming line frame of the ``.json`` files below ``basket_root``, at any depth."""
    reader = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(basket_root).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def apply_batch(
    spark: SparkSession,
    lines: DataFrame,
    batch_id: int,
    table_path: str,
    quarantine_path: str,
    writer: str,
    keys: tuple[str, ...] = ("date_of_purchase",),
) -> None:
    """Apply one micro-batch of basket lines to the table, at most once per batch id."""
    if store.is_committed(spark, table_path, writer, batch_id):
        return
    # A task can read many small files, but too few to be worth its own cost in each pass over the lines.
    lines = lines.hint("rebalance").persist()
    try:
        corrupt = corrupt_lines(lines, keep=["path", "landed_at"]).select("path", "line", "landed_at")
        if not corrupt.isEmpty():
            store.create_or_merge(spark, corrupt, quarantine_path, ["path", "line"])
        items = clean_basket_lines(lines, keep=["path", "landed_at"])
        backfill.load_together(
            spark,
            items,
            table_path,
            list(keys),
            F.struct(F.col("landed_at"), F.col("path")),
            batches=lines.select(F.struct("landed_at", "path")).distinct(),
            columns=TRANSACTION_COLUMNS,
            writer=writer,
            writer_version=batch_id,
        )
    finally:
        lines.unpersist()


def start_basket_stream(
    spark: SparkSession,
    basket_root: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    keys: tuple[str, ...] = ("date_of_purchase",),
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest; with ``available_now`` it stops once every landed file is applied.

    Each batch has a fixed cost. Without ``max_files_per_trigger`` a batch takes
    all files that wait, so that a large backlog is soon worked off.
    """
    writer = f"stream:{checkpoint}"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch.sparkSession, batch, batch_id, table_path, quarantine_path, writer, keys)

    stream = basket_line_stream(spark, basket_root, max_files_per_trigger).writeStream.foreachBatch(each_batch)
    stream = stream.option("checkpointLocation", checkpoint)
    if available_now:
        stream = stream.trigger(availableNow=True)
    return stream.start()


def stream_history(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per applied basket file: the table version and the stream batch that applied it.

    The record is written in the same step as the file's rows, so a restart
    can neither skip a file here nor repeat one.
    """
    applied = store.read_log(spark, table_path).filter(F.col("writer").isNotNull())
    file = F.from_json("batch", "batch struct<landed_at: timestamp, path: string>")["batch"]
    return (
        applied.groupBy("version", "operation", "source_rows", F.col("writer_version").alias("batch_id"), file.alias("_file"))
        .agg(F.sum("num_records").alias("inserted_rows"))
        .select("_file.path", "_file.landed_at", "version", "operation", "source_rows", "inserted_rows", "batch_id")
    )
