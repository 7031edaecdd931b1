"""Exporting tables to a path in a named format, replacing what was there."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import paths as fs

EXPORT_FORMATS = ("parquet", "orc", "json", "csv")


# Values keep their spaces, quotes and line breaks when read back.
_CSV = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _reader(spark: SparkSession, format: str):
    reader = spark.read.format(format)
    return reader.options(**_CSV, multiLine="true") if format == "csv" else reader


def _writer(df: DataFrame, format: str):
    writer = df.write.format(format)
    if format == "csv":
        writer = writer.options(**_CSV)
    return writer


def export_table(spark: SparkSession, df: DataFrame, path: str, format: str = "parquet") -> str:
    """Write ``df`` to ``path`` in ``format``, replacing the path's content.

    The format is checked before anything is written. The rows are written to
    a folder beside ``path``, which then takes its place, so ``df`` may read
    from ``path`` itself. What was there before is kept in the sibling folder
    ``_replaced``.
    """
    format = format.lower()
    if format not in EXPORT_FORMATS:
        raise ValueError(f"unknown export format {format!r}; choose one of {EXPORT_FORMATS}")
    parent, _, name = fs.qualify(spark, path).rstrip("/").rpartition("/")
    fresh = f"{name}-{uuid.uuid4().hex}"
    _writer(df, format).save(f"{parent}/_{fresh}")
    if fs.exists(spark, path):
        fs.rename(spark, path, f"{parent}/_replaced/{fresh}")
    fs.rename(spark, f"{parent}/_{fresh}", path)
    return path


def export_tables(spark: SparkSession, tables: list[tuple[DataFrame, str, str]]) -> list[str]:
    """Export several ``(df, path, format)`` entries; every format is checked first."""
    for _, _, format in tables:
        if format.lower() not in EXPORT_FORMATS:
            raise ValueError(f"unknown export format {format!r}; choose one of {EXPORT_FORMATS}")
    return [export_table(spark, df, path, format) for df, path, format in tables]


def read_export(spark: SparkSession, path: str, format: str, schema=None) -> DataFrame:
    """Read back an export from its path alone."""
    reader = _reader(spark, format.lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
