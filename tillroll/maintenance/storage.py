"""What a folder of table storage still holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import paths as fs


def present_files(spark: SparkSession, root: str) -> DataFrame:
    """Relative paths of the files below ``root`` (Spark's distributed listing)."""
    qualified = fs.qualify(spark, root).rstrip("/") + "/"
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path")
    return listing.select(F.substring("path", len(qualified) + 1, 1 << 30).alias("file_path"))


def remaining_files(spark: SparkSession, storage: DataFrame, root: str) -> DataFrame:
    """The rows of an earlier listing whose files (``file_path``, relative to ``root``) are still there."""
    present = present_files(spark, root).withColumnRenamed("file_path", "_present")
    return storage.join(present, storage["file_path"] == present["_present"], "left_semi").select(
        "file_path", "table_path", "size_bytes", "modified_at"
    )
