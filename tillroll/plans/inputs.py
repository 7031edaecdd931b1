"""Access to the recorded landing tables and the cleaned views built on them.

The landing area is recorded in six Parquet tables inside one folder:
``basket_lines``, ``customer_lines`` and ``product_lines`` (the text lines
of the landed files), ``landed_files`` (the landing listing), and
``table_log`` / ``table_files`` (the managed tables' commit log and
storage listing). Every report takes that folder as its argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import clean_basket_lines, clean_customer_lines, clean_product_lines

BASKET_ROOT = "landing/sales/transactions"
CUSTOMER_ROOT = "landing/sales/customers"
PRODUCT_ROOT = "landing/sales/products"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One recorded table of the folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def json_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of the landed basket files whose path contains '.json'."""
    return table(spark, source_dir, "basket_lines").filter(F.col("path").contains(".json"))


def items(spark: SparkSession, source_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Cleaned line items of all landed basket files (repeats kept)."""
    return clean_basket_lines(json_lines(spark, source_dir), keep=keep)


def customer_rows(spark: SparkSession, source_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Cleaned customer rows of all customer deliveries."""
    return clean_customer_lines(table(spark, source_dir, "customer_lines"), keep=keep)


def product_rows(spark: SparkSession, source_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Product rows of all catalog deliveries, values unchanged."""
    return clean_product_lines(table(spark, source_dir, "product_lines"), keep=keep)


def landed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "landed_files")
