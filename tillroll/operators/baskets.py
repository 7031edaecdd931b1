"""Baskets: line items grouped by ``(customer_id, date_of_purchase)``.

A basket is a distinct ``(customer_id, date_of_purchase)`` pair among item
rows with both values non-NULL; its value sums its non-NULL prices (0 if
none) and its items count its rows, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASKET_KEY = ["customer_id", "date_of_purchase"]


def basket_rows(items: DataFrame) -> DataFrame:
    """Item rows that belong to a basket (both key values present)."""
    return items.filter(F.col("customer_id").isNotNull() & F.col("date_of_purchase").isNotNull())


def revenue(price: str = "price") -> F.Column:
    """Sum of non-NULL prices as bigint, 0 when there is none."""
    return F.coalesce(F.sum(F.col(price).cast("bigint")), F.lit(0)).cast("bigint")


def baskets(items: DataFrame) -> DataFrame:
    """One row per basket: key, ``date`` (of its rows), ``items`` and ``value``."""
    return basket_rows(items).groupBy(*BASKET_KEY).agg(
        F.min("date").alias("date"),
        F.count(F.lit(1)).alias("items"),
        revenue().alias("value"),
    )
