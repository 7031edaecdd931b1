"""Loading stored tables, one or several, in a named format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.sinks import store
from tillroll.sources import paths as fs


def load_table(
    spark: SparkSession,
    path: str | list[str],
    format: str = "parquet",
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Load one or several stored tables as one, merging file schemas by name.

    A table written by :mod:`tillroll.sinks.store` is read in the schema its
    log records, so no file footer has to be read; other Parquet data is
    read with ``mergeSchema``, and columns missing from some files read as
    NULL. Several paths give the union of their rows. A missing path is an
    error that names it.
    """
    paths = [path] if isinstance(path, str) else list(path)
    for p in paths:
        if not fs.exists(spark, p):
            raise FileNotFoundError(f"table path does not exist: {p}")
    if schema is None and format == "parquet" and len(paths) == 1 and store.read_log(spark, paths[0]) is not None:
        return store.read_table(spark, paths[0])
    reader = spark.read.format(format).option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    if format == "csv":
        reader = reader.option("header", "true")
    return reader.load(paths)
