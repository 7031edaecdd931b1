"""Jobs that write stored tables from the recorded landing tables.

Each job writes below a fresh folder of the session's shared work root
(``spark.checkpoint.dir``) and returns the stored result read back lazily,
so the folder outlives the returned DataFrame.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.csv import is_blank
from tillroll.functions.text import dir_date
from tillroll.maintenance import retention
from tillroll.operators.cleaning import (
    CUSTOMER_COLUMNS,
    PRODUCT_COLUMNS,
    TRANSACTION_COLUMNS,
    clean_basket_lines,
    clean_transactions,
)
from tillroll.operators.dimensions import with_file_order
from tillroll.operators.ordered_merge import batch_counts, first_batch_rows
from tillroll.plans import inputs
from tillroll.sinks import backfill, store
from tillroll.sinks.catalog import save_table_if_absent as save_if_absent
from tillroll.sinks.export import EXPORT_FORMATS, export_tables as export_all, read_export
from tillroll.sources import paths as fs
from tillroll.sinks.scratch import materialise
from tillroll.sources.json_lines import basket_records, corrupt_lines
from tillroll.sources.tables import load_table

# Files landed before this instant form the first load; directories dated
# before this day form the older batch.
CUTOFF_UTC = "2022-01-01 00:00:00Z"
CUTOFF_DATE = _dt.date(2022, 1, 1)


def _landed_before(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items of files landed before the cutoff (UTC)."""
    lines = inputs.json_lines(spark, source_dir).filter(F.col("landed_at") < F.lit(CUTOFF_UTC).cast("timestamp"))
    return clean_basket_lines(lines)


def _items_by_directory(spark: SparkSession, source_dir: str, before: bool, keep: list[str] | None = None) -> DataFrame:
    """Items of files in directories dated before (or from) the cutoff date."""
    lines = inputs.json_lines(spark, source_dir)
    day = dir_date(F.col("path"))
    lines = lines.filter(day < F.lit(CUTOFF_DATE)) if before else lines.filter(day >= F.lit(CUTOFF_DATE))
    return clean_basket_lines(lines, keep=keep)


def merge_insert_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored transactions of early files, merged insert-only with all files on date_of_purchase."""
    path = fs.new_work_dir(spark, "merge_insert_only") + "/transactions"
    store.write_table(spark, _landed_before(spark, source_dir), path, ["date_of_purchase"])
    store.merge_insert_only(spark, inputs.items(spark, source_dir), path, ["date_of_purchase"])
    return store.read_table(spark, path)


def merge_evolve_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Later rows carrying store_id merged into an older five-column table, widening it by name."""
    path = fs.new_work_dir(spark, "merge_evolve_schema") + "/transactions"
    store.write_table(spark, _items_by_directory(spark, source_dir, before=True), path, ["date_of_purchase"])
    later = _items_by_directory(spark, source_dir, before=False, keep=["store_id"])
    later = later.select("store_id", *TRANSACTION_COLUMNS)  # column order differs on purpose: matched by name
    store.merge_insert_only(spark, later, path, ["date_of_purchase"], evolve_schema=True)
    return store.read_table(spark, path).select(*TRANSACTION_COLUMNS, "store_id")


def create_or_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three loads into one path (early files, all files, all files again): the load history."""
    path = fs.new_work_dir(spark, "create_or_merge") + "/transactions"
    loads = [_landed_before(spark, source_dir), inputs.items(spark, source_dir), inputs.items(spark, source_dir)]
    commits = []
    for df in loads:
        commits.append(store.create_or_merge(spark, df, path, ["date_of_purchase"]))
        retention.expired_files(spark, path).count()
    rows = [(c.version, c.operation, ",".join(c.keys), c.source_rows, c.inserted_rows) for c in commits]
    history = spark.createDataFrame(rows, "version bigint, operation string, keys string, source_rows bigint, inserted_rows bigint")
    return history


def replace_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """A stored transactions table replaced in one step by the customer rows."""
    path = fs.new_work_dir(spark, "replace_table") + "/table"
    store.write_table(spark, inputs.items(spark, source_dir), path)
    store.write_table(spark, inputs.customer_rows(spark, source_dir), path)
    return store.read_table(spark, path)


def export_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three cleaned tables exported in four formats and counted back from each path."""
    root = fs.new_work_dir(spark, "export_tables")
    tables = {
        "transactions": inputs.items(spark, source_dir),
        "customers": inputs.customer_rows(spark, source_dir),
        "products": inputs.product_rows(spark, source_dir),
    }
    entries = [(df, f"{root}/{name}/{fmt}", fmt) for name, df in tables.items() for fmt in EXPORT_FORMATS]
    export_all(spark, entries)
    counts = [
        read_export(spark, path, fmt, tables[name].schema)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), F.lit(fmt).alias("format"), "row_count")
        for name in tables
        for fmt in EXPORT_FORMATS
        for path in [f"{root}/{name}/{fmt}"]
    ]
    return reduce(DataFrame.unionByName, counts)


def save_table_if_absent(spark: SparkSession, source_dir: str, name: str | None = None) -> DataFrame:
    """Customer rows saved as a catalog table; a second save under the same name does nothing."""
    name = name or f"customer_table_{uuid.uuid4().hex[:8]}"
    save_if_absent(spark, inputs.customer_rows(spark, source_dir), name)
    save_if_absent(spark, inputs.product_rows(spark, source_dir), name)
    return spark.table(name)


def load_stored_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """A stored table holding two batches with different columns, loaded as one."""
    path = fs.new_work_dir(spark, "load_stored_table") + "/transactions"
    early = _items_by_directory(spark, source_dir, before=True)
    late = _items_by_directory(spark, source_dir, before=False, keep=["store_id"]).select(*TRANSACTION_COLUMNS, "store_id")
    early.write.parquet(path)
    late.write.mode("append").parquet(path)
    return load_table(spark, path).select(*TRANSACTION_COLUMNS, "store_id")


def quarantine_corrupt_lines(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Corrupt basket lines written to a quarantine table, and the items of all other lines to a transactions table.

    Both tables, ``corrupt_lines`` and ``transactions``, lie below ``root``, by
    default a new work folder. Returns the quarantined lines.
    """
    root = root or fs.new_work_dir(spark, "quarantine")
    lines = inputs.json_lines(spark, source_dir)
    corrupt = corrupt_lines(lines, keep=["path", "line_no", "landed_at"]).select("path", "line_no", "line", "landed_at")
    store.write_table(spark, corrupt, f"{root}/corrupt_lines", ["path", "line_no"])
    store.create_or_merge(spark, clean_basket_lines(lines), f"{root}/transactions", ["date_of_purchase"])
    return store.read_table(spark, f"{root}/corrupt_lines")


def transactions_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """A stored table of each basket's first delivery, however often its line or file was delivered.

    A basket is known by its customer and purchase time; baskets that lack
    either can't be recognised again and all count.
    """
    path = fs.new_work_dir(spark, "transactions_deduplicated") + "/transactions"
    delivery = ["landed_at", "path", "line_no"]
    basket = ["customer_id", "date_of_purchase"]
    first = first_batch_rows(inputs.items(spark, source_dir, keep=delivery), basket, F.struct(*delivery))
    store.create_or_merge(spark, first.select(*TRANSACTION_COLUMNS), path, basket)
    return store.read_table(spark, path)


def _load_deliveries(spark: SparkSession, rows: DataFrame, lines: DataFrame, listing: DataFrame, path: str, key: str, columns: list[str], late: list[str]) -> DataFrame:
    """Load each file's rows in order of arrival, also files without rows, and read the table back."""
    delivery = F.struct("_modified_at", "path")
    files = with_file_order(lines.select("path").distinct(), listing).select(delivery.alias("file"))
    backfill.load_in_order(spark, with_file_order(rows, listing), path, [key], delivery, columns, batches=files, late_columns=late)
    table = store.read_table(spark, path)
    return table.select(*(F.col(c) if c in table.columns else F.lit(None).cast("string").alias(c) for c in columns))


def customers_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer deliveries loaded file by file in arrival order, insert-only on customer_id.

    The table gains the column home_store with the first file that brings it.
    """
    path = fs.new_work_dir(spark, "customers_load") + "/customers"
    lines, listing = inputs.table(spark, source_dir, "customer_lines"), inputs.landed_files(spark, source_dir)
    rows = inputs.customer_rows(spark, source_dir, keep=["path"])
    return _load_deliveries(spark, rows, lines, listing, path, "customer_id", CUSTOMER_COLUMNS, late=["home_store"])


def products_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product catalog deliveries loaded in arrival order, insert-only on product_id."""
    path = fs.new_work_dir(spark, "products_load") + "/products"
    lines, listing = inputs.table(spark, source_dir, "product_lines"), inputs.landed_files(spark, source_dir)
    rows = inputs.product_rows(spark, source_dir, keep=["path"])
    return _load_deliveries(spark, rows, lines, listing, path, "product_id", PRODUCT_COLUMNS, late=[])


def load_reconciliation_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing date: lines read, corrupt lines, item rows, rows inserted and skipped.

    Inserted rows follow a day-by-day insert-only load on date_of_purchase,
    computed for all days at once.
    """
    lines = inputs.json_lines(spark, source_dir).filter(~is_blank(F.col("line")))
    records = materialise(spark, basket_records(lines, keep=["path"]).withColumn("dir_date", dir_date(F.col("path"))), "records")
    read = records.groupBy("dir_date").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.col("_corrupt_record")).alias("corrupt_lines")
    )
    items = clean_transactions(records, keep=["dir_date"])
    kept = first_batch_rows(items, ["date_of_purchase"], F.col("dir_date"))
    counts = batch_counts(items, kept, F.col("dir_date")).withColumnRenamed("_batch", "dir_date")
    return (
        read.join(counts, "dir_date", "left")
        .na.fill(0, ["corrupt_lines", "source_rows", "inserted_rows", "skipped_rows"])
        .select(
            "dir_date",
            F.col("lines").cast("bigint"),
            F.col("corrupt_lines").cast("bigint"),
            F.col("source_rows").cast("bigint").alias("item_rows"),
            F.col("inserted_rows").cast("bigint"),
            F.col("skipped_rows").cast("bigint"),
        )
    )
