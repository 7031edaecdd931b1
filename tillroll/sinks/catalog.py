"""Saving tables into the session catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import paths as fs


def catalog_format(spark: SparkSession) -> str:
    """``hive`` when the session has Hive support, else ``parquet``."""
    implementation = spark.conf.get("spark.sql.catalogImplementation", "in-memory")
    return "hive" if implementation == "hive" else "parquet"


def save_table_if_absent(spark: SparkSession, df: DataFrame, name: str, format: str | None = None) -> bool:
    """Save ``df`` as catalog table ``name`` unless a table of that name exists.

    Names compare case-insensitively, as the catalog does. Returns True if
    the table was written. The existence check goes through the catalog,
    not ``mode("ignore")``. If a folder the catalog does not know already
    occupies the table's managed location (left by an earlier session
    without a persistent catalog), the table is saved as an external table
    in a new folder beside it; the old folder is left alone.
    """
    if spark.catalog.tableExists(name):
        return False
    writer = df.write.format(format or catalog_format(spark))
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if warehouse and fs.exists(spark, f"{warehouse.rstrip('/')}/{name.lower()}"):
        writer = writer.option("path", f"{warehouse.rstrip('/')}/{name.lower()}-{uuid.uuid4().hex}")
    writer.saveAsTable(name)
    return True
