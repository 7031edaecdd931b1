"""Cutting a long job into stages by writing tables to the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import paths

#: Folders that were made for the result that is being computed, if any.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the session's checkpoint folder, deleted with a result that is ``settled``."""
    path = paths.new_work_dir(spark, label)
    if _made.get() is not None:
        _made.get().append(path)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and read it back.

    What follows starts from that table: it is computed once, and lost
    executors don't bring its whole lineage back.
    """
    path = new_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(result: Callable[[], DataFrame], label: str) -> DataFrame:
    """Store what ``result`` returns, then delete the tables that it stored on the way there."""
    made: list[str] = []
    within = _made.set(made)
    try:
        df = result()
    finally:
        _made.reset(within)
    table = stored(df, label)
    for path in made:
        paths.delete(df.sparkSession, path, recursive=True)
    return table
