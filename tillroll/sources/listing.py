"""Discovering landed files (listing as a DataFrame) and picking a reader.

A listing is a DataFrame ``(path string, length bigint, modified_at
timestamp)``. It can come from storage (:func:`list_files`) or from a
recorded inventory of the landing area; :func:`select_files` applies the
same selection rule to either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import paths as fs

LISTING_COLUMNS = ["path", "length", "modified_at"]


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` at any depth, as a listing.

    Uses Spark's distributed file listing (the ``binaryFile`` source with
    the content column pruned, so no file is read). Like every Spark file
    source it skips names starting with ``_`` or ``.``.
    """
    if not fs.exists(spark, root):
        raise FileNotFoundError(f"input path does not exist: {root}")
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(
            F.col("path"),
            F.col("length").cast("bigint").alias("length"),
            F.col("modificationTime").alias("modified_at"),
        )
    )
    return listing


def select_files(listing: DataFrame, root: str, pattern: str | None = None) -> DataFrame:
    """Files of a listing below ``root`` whose path below it matches ``pattern``.

    ``pattern`` is a regular expression searched (not anchored) in the path
    relative to ``root``, case-sensitively. Files whose own name starts
    with ``_`` or ``.`` and empty files are left out.
    """
    prefix = root.rstrip("/") + "/"
    relative = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    selected = listing.filter(
        F.col("path").startswith(prefix)
        & (F.length(relative) > 0)
        & ~name.startswith("_")
        & ~name.startswith(".")
        & (F.col("length") > 0)
    )
    if pattern is not None:
        selected = selected.filter(relative.rlike(pattern))
    return selected.select(*LISTING_COLUMNS)


def find_files(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Files below ``root`` at any depth whose relative path matches ``pattern``."""
    return select_files(list_files(spark, fs.qualify(spark, root)), fs.qualify(spark, root), pattern)


def extension_of(path: str) -> str:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[-1].lower() if "." in name else ""
