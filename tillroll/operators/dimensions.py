"""Dimension lookups and skew-aware joins of line items to them.

Insert-only loading keeps, for each key, the rows of the first delivery
that brought it. The value a report should join is that key's
*first-loaded* row: the earliest delivery file (by the landing listing's
modification time, then path), then the lowest line number. That row is
found with one grouped ``min_by`` per key, which Spark aggregates partially
on the map side, so a key delivered many times never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import normalise_category


def file_order(listing: DataFrame) -> DataFrame:
    """``(path, modified_at)`` of each landed file, for ordering deliveries."""
    return listing.select(F.col("path").alias("_order_path"), F.col("modified_at").alias("_modified_at"))


def with_file_order(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Rows (with ``path``) tagged with their file's ``_modified_at``.

    The listing has one row per file; Spark broadcasts it when its measured
    size is small and shuffles it otherwise.
    """
    order = file_order(listing)
    return rows.join(order, rows["path"] == order["_order_path"], "left").drop("_order_path")


def delivery_rank(rows: DataFrame) -> F.Column:
    """Ordering of a delivered row: file time, file path, line number."""
    return F.struct(F.col("_modified_at"), F.col("path"), F.col("line_no"))


def first_loaded(rows: DataFrame, listing: DataFrame, key: str, values: list[str]) -> DataFrame:
    """For each non-NULL key, the values of its first-loaded row."""
    ordered = with_file_order(rows, listing).filter(F.col(key).isNotNull())
    picked = ordered.groupBy(key).agg(F.min_by(F.struct(*values), delivery_rank(ordered)).alias("_first"))
    return picked.select(key, *[F.col(f"_first.{v}").alias(v) for v in values])


def customer_scores(customer_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """``(customer_id, loyalty_score)`` of each customer's first-loaded row."""
    return first_loaded(customer_rows, listing, "customer_id", ["loyalty_score"])


def product_lookup(product_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """``(product_id, product_description, category)`` of each product's first-loaded row.

    ``category`` is the delivered category trimmed and lower-cased, NULL
    when empty.
    """
    first = first_loaded(product_rows, listing, "product_id", ["product_description", "product_category"])
    return first.select(
        "product_id",
        "product_description",
        normalise_category(F.col("product_category")).alias("category"),
    )


def left_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join of ``df`` to a one-row-per-key ``lookup`` on ``key``.

    One scan of ``df``. Rows with a NULL key match nothing and keep NULLs.
    A hot key (or many NULL keys, which all hash to one partition) is left
    to adaptive execution, which broadcasts a small lookup or splits the
    skewed partition of the sort-merge join.
    """
    value_columns = [c for c in lookup.columns if c != key]
    return df.join(lookup, key, "left").select(*df.columns, *value_columns)
