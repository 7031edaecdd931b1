"""Reading a landed file or folder with the reader its extension names.

``csv`` files are read by header (:mod:`tillroll.sources.csv_lines`);
``json`` files are JSON lines, parsed into a declared schema
(:mod:`tillroll.sources.json_lines`) or, without one, by Spark's JSON
source with schema inference. A folder is read at any depth, keeping the
files whose relative path matches a regular expression; all of them must
share one extension. Partition-style folder names such as ``d=2021-03-04``
do not become columns.
"""

from __future__ import annotations

import re
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import paths as fs
from tillroll.sources.csv_lines import read_csv
from tillroll.sources.json_lines import parse_records, read_json, text_lines
from tillroll.sources.listing import extension_of

READERS = ("csv", "json")


def read_paths(
    spark: SparkSession,
    paths: list[str],
    extension: str,
    columns: list[str] | None = None,
    json_fields: list[tuple[str, str]] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Read files of one format. ``keep`` adds file columns (``path``, ``landed_at``...)."""
    if extension == "csv":
        return read_csv(spark, paths, columns, keep=keep)
    if extension == "json":
        if json_fields is None:
            return read_json(spark, paths)
        return parse_records(text_lines(spark, paths), json_fields, keep=keep)
    raise ValueError(f"no reader for extension {extension!r} of {paths[:3]}; known: {READERS}")


def _relative(root: str) -> F.Column:
    """Path of ``_metadata.file_path`` below ``root`` (qualified)."""
    return F.substring(F.col("_metadata.file_path"), len(root.rstrip("/")) + 2, 1 << 30)


def read_directory(
    spark: SparkSession,
    root: str,
    pattern: str | None = None,
    columns: list[str] | None = None,
    json_fields: list[tuple[str, str]] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Read every file below ``root`` whose relative path matches ``pattern`` as one table.

    The folder is listed once, by the text source that then reads it; the
    selected files are those whose path below ``root`` matches ``pattern``
    (Spark's listing already skips names starting with ``_`` or ``.``).
    Raises if the folder is missing, selects no file, mixes extensions or
    has an extension without a reader.
    """
    if not fs.is_dir(spark, root):
        raise FileNotFoundError(f"input folder does not exist: {root}")
    qualified = fs.qualify(spark, root).rstrip("/")
    listed = spark.read.option("recursiveFileLookup", "true").text(root)
    base = urlparse(qualified).path.rstrip("/") + "/"
    # Spark lists its input files URL-encoded, but readers take plain paths.
    selected = [
        unquote(f)
        for f in listed.inputFiles()
        if pattern is None or re.search(pattern, unquote(urlparse(f).path)[len(base):]) is not None
    ]
    if not selected:
        raise FileNotFoundError(f"no file selected below {root}")
    extensions = sorted({extension_of(f) for f in selected})
    if len(extensions) != 1:
        raise ValueError(f"files below {root} mix extensions {extensions}; read one format at a time")
    extension = extensions[0]
    if extension not in READERS:
        raise ValueError(f"files below {root} have extension {extension!r}, which has no reader; known: {READERS}")
    if extension == "json" and json_fields is not None:
        lines = listed.select(
            F.col("_metadata.file_path").alias("path"),
            F.col("value").alias("line"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
        )
        if pattern is not None:
            lines = lines.filter(_relative(qualified).rlike(pattern))
        return parse_records(lines, json_fields, keep=keep)
    return read_paths(spark, selected, extension, columns, json_fields, keep)


def read_file(
    spark: SparkSession,
    path: str,
    pattern: str | None = None,
    columns: list[str] | None = None,
    json_fields: list[tuple[str, str]] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Read a file by its extension, or a folder with :func:`read_directory`."""
    if fs.is_dir(spark, path):
        return read_directory(spark, path, pattern, columns, json_fields, keep)
    if not fs.is_file(spark, path):
        raise FileNotFoundError(f"input path does not exist: {path}")
    extension = extension_of(path)
    if extension not in READERS:
        raise ValueError(f"{path} has extension {extension!r}, which has no reader; known: {READERS}")
    return read_paths(spark, [path], extension, columns, json_fields, keep)
