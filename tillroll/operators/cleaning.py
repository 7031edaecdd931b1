"""Cleaning of the three sales inputs into their table shapes.

* transactions: one typed row per basket element,
  ``customer_id, date_of_purchase, price int, product_id, date``;
* customers: ``customer_id, loyalty_score int, home_store``;
* products: ``product_id, product_description, product_category``, unchanged.

The cleaners are pure and lazy: they start no Spark job and filter or
deduplicate nothing, so repeated lines give repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import json as J
from tillroll.functions.text import date_from_text, int_from_text
from tillroll.sources.csv_lines import parse_csv_lines
from tillroll.sources.json_lines import basket_records

TRANSACTION_COLUMNS = ["customer_id", "date_of_purchase", "price", "product_id", "date"]
CUSTOMER_COLUMNS = ["customer_id", "loyalty_score", "home_store"]
PRODUCT_COLUMNS = ["product_id", "product_description", "product_category"]

TRANSACTION_SCHEMA = "customer_id string, date_of_purchase string, price int, product_id string, date date"
CUSTOMER_SCHEMA = "customer_id string, loyalty_score int, home_store string"
PRODUCT_SCHEMA = "product_id string, product_description string, product_category string"


def clean_transactions(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Basket records to line items, one row per basket element.

    ``records`` has the declared basket schema (see
    :data:`tillroll.sources.json_lines.BASKET_FIELDS`). A NULL, missing or
    empty basket gives no row; a NULL element gives a row with NULL price
    and product_id. ``price`` keeps the integer part of a JSON number or
    numeric string (exponents, other text and out-of-range values give
    NULL); ``date`` is the calendar date of ``date_of_purchase``.
    ``keep`` carries extra record columns (e.g. ``path``, ``store_id``).
    """
    keep = list(keep or [])
    items = records.select(
        *keep,
        "customer_id",
        "date_of_purchase",
        date_from_text(F.col("date_of_purchase")).alias("date"),
        F.posexplode_outer(F.col("basket")).alias("position", "item"),
    )
    # posexplode_outer rather than explode: the optimizer derives a filter
    # from explode and pushes it below the parse, which would then run
    # once per use. An absent or empty basket gives a NULL position.
    return items.filter(F.col("position").isNotNull()).select(
        *keep,
        "customer_id",
        "date_of_purchase",
        J.json_int(F.col("item.price")).alias("price"),
        F.col("item.product_id").alias("product_id"),
        "date",
    )


def clean_basket_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Landed basket lines (a line frame) to typed line items.

    Blank lines and lines that are not one JSON object give no rows.
    """
    keep = list(keep or [])
    line_columns = [c for c in keep if c in lines.columns]
    return clean_transactions(basket_records(lines, keep=line_columns), keep=keep)


def clean_customers(rows: DataFrame) -> DataFrame:
    """Customer rows with ``loyalty_score`` as int; other columns pass through."""
    return rows.withColumn("loyalty_score", int_from_text(F.col("loyalty_score")))


def clean_products(rows: DataFrame) -> DataFrame:
    """The product dimension, values unchanged."""
    return rows


def clean_customer_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Customer CSV line frame to typed customer rows."""
    return clean_customers(parse_csv_lines(lines, CUSTOMER_COLUMNS, keep=keep))


def clean_product_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Product CSV line frame to product rows, values unchanged."""
    return clean_products(parse_csv_lines(lines, PRODUCT_COLUMNS, keep=keep))
