"""The basket ingest: landed files to three keyed tables, queried through views.

:func:`run_sales_load` is the whole job. It reads the landed basket JSON
files and the customer and product CSV deliveries (each folder with the
reader its file extension names), cleans them, registers the cleaned inputs
as views, creates each keyed table or merges into it insert-only, records
one history entry per load, lists the files retention would remove, reloads
the stored tables as views and returns ``SELECT * FROM transactions``.

Running it again over the same files adds only rows whose key is NULL. A
run stopped part way can simply be started again: a table whose create was
interrupted does not exist yet and is created, and a table already written
is merged into.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillroll.maintenance import retention
from tillroll.operators.cleaning import (
    CUSTOMER_COLUMNS,
    PRODUCT_COLUMNS,
    clean_customers,
    clean_products,
    clean_transactions,
)
from tillroll.operators.profile import register_views
from tillroll.sinks import store
from tillroll.sources.files import read_directory, read_file
from tillroll.sources.json_lines import BASKET_FIELDS
from tillroll.sources.tables import load_table

TRANSACTIONS_KEYS = ("date_of_purchase",)
CUSTOMERS_KEYS = ("customer_id",)
PRODUCTS_KEYS = ("product_id",)

INPUT_VIEWS = {"transactions": "transactionDF", "customers": "customerDF", "products": "productDF"}


@dataclass
class SalesLoad:
    """What one run of the ingest did."""

    transactions: DataFrame
    commits: dict[str, store.Commit] = field(default_factory=dict)
    history: dict[str, DataFrame] = field(default_factory=dict)
    expired: dict[str, DataFrame] = field(default_factory=dict)


def read_sales_inputs(
    spark: SparkSession,
    landing_root: str,
    customers: str = "sales/customers",
    products: str = "sales/products",
) -> dict[str, DataFrame]:
    """Cleaned transactions, customers and products from a landing folder.

    Expects ``sales/transactions`` (basket ``.json`` files at any depth)
    below ``landing_root``; other files in that folder are not read.
    ``customers`` and ``products`` name a folder of CSV deliveries or a
    single CSV file there.
    """
    root = landing_root.rstrip("/")
    baskets = read_directory(spark, f"{root}/sales/transactions", pattern=r"\.json", json_fields=BASKET_FIELDS)
    customer_rows = read_file(spark, f"{root}/{customers}", columns=CUSTOMER_COLUMNS)
    product_rows = read_file(spark, f"{root}/{products}", columns=PRODUCT_COLUMNS)
    return {
        "transactions": clean_transactions(baskets),
        "customers": clean_customers(customer_rows),
        "products": clean_products(product_rows),
    }


def run_sales_load(
    spark: SparkSession,
    landing_root: str,
    lake_root: str,
    keys: dict[str, tuple[str, ...]] | None = None,
    retention_hours: int = 168,
    customers: str = "sales/customers",
    products: str = "sales/products",
    expired_in_hours: int = 0,
) -> SalesLoad:
    """Ingest the landing folder into ``lake_root/{transactions,customers,products}``.

    ``keys`` overrides the merge key of a table (for example
    ``{"transactions": ("customer_id", "date_of_purchase")}``). Every key is
    checked before the first write. ``customers`` and ``products`` are a
    folder or a file below the landing folder. The result also holds each
    table's history, one row per load with the newest first, and its files
    that retention lets go ``expired_in_hours`` after the load.
    """
    keys = {
        "transactions": TRANSACTIONS_KEYS,
        "customers": CUSTOMERS_KEYS,
        "products": PRODUCTS_KEYS,
        **(keys or {}),
    }
    cleaned = read_sales_inputs(spark, landing_root, customers, products)
    for name, df in cleaned.items():
        store._check_keys(keys[name], df.columns)
    register_views({INPUT_VIEWS[name]: df for name, df in cleaned.items()})

    result = SalesLoad(transactions=None)  # set below
    lake = lake_root.rstrip("/")
    for name, df in cleaned.items():
        path = f"{lake}/{name}"
        result.commits[name] = store.create_or_merge(spark, df, path, keys[name])
        result.history[name] = retention.history(spark, path)
        as_of = _dt.datetime.now(_dt.timezone.utc) + _dt.timedelta(hours=expired_in_hours)
        result.expired[name] = retention.list_expired(spark, path, retention_hours, as_of)

    stored = {name: load_table(spark, f"{lake}/{name}") for name in cleaned}
    register_views(stored)
    result.transactions = spark.sql("SELECT * FROM transactions")
    return result
