"""The single building blocks of the ingest, each run on its own over the recorded tables.

These show one operator at a time (explode, flatten, project, cast,
create, register views, query them) on the landed basket and customer
lines, so each can be checked and timed in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import CUSTOMER_COLUMNS
from tillroll.operators.profile import profile_catalog, register_views
from tillroll.operators.transforms import cast_date, cast_int, explode_array, flatten_struct, select_columns
from tillroll.plans import inputs
from tillroll.sinks import store
from tillroll.sources import paths as fs
from tillroll.sources.csv_lines import parse_csv_lines
from tillroll.sources.json_lines import read_basket_json

INPUT_VIEWS = ("transactionDF", "customerDF", "productDF")


def _baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    records = read_basket_json(inputs.json_lines(spark, source_dir))
    return records.filter(F.col("_corrupt_record").isNull()).select("customer_id", "date_of_purchase", "basket")


def explode_basket(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per basket element (NULL and empty baskets give none; repeats are kept)."""
    return explode_array(_baskets(spark, source_dir), "basket", "basket_element")


def flatten_basket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exploded basket elements with their fields promoted to columns (price as text)."""
    return flatten_struct(explode_basket(spark, source_dir), "basket_element")


def select_basket_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flattened elements projected to product, price and customer, in that order."""
    return select_columns(flatten_basket(spark, source_dir), ["product_id", "price", "customer_id"])


def cast_purchase_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flattened elements with the calendar date of their purchase time appended."""
    return cast_date(flatten_basket(spark, source_dir), "date_of_purchase", "date")


def cast_loyalty_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows read as text, with the loyalty score converted to int."""
    rows = parse_csv_lines(inputs.table(spark, source_dir, "customer_lines"), CUSTOMER_COLUMNS)
    return cast_int(rows, "loyalty_score")


def create_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """A stored table created from the cleaned line items, read back from its path."""
    path = fs.new_work_dir(spark, "create_table") + "/transactions"
    store.write_table(spark, inputs.items(spark, source_dir), path, ["date_of_purchase"])
    return store.read_table(spark, path)


def _register_inputs(spark: SparkSession, source_dir: str) -> None:
    register_views(
        {
            "transactionDF": inputs.items(spark, source_dir),
            "customerDF": inputs.customer_rows(spark, source_dir),
            "productDF": inputs.product_rows(spark, source_dir),
        }
    )


def register_input_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the cleaned inputs as views and describe them (kind and row count)."""
    _register_inputs(spark, source_dir)
    return profile_catalog(spark, list(INPUT_VIEWS))


def query_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spark SQL over the registered views: every transaction with its customer's delivered score."""
    _register_inputs(spark, source_dir)
    return spark.sql(
        "SELECT t.customer_id, t.date_of_purchase, t.price, t.product_id, t.date, c.loyalty_score "
        "FROM transactionDF t LEFT JOIN (SELECT customer_id, min(loyalty_score) AS loyalty_score "
        "FROM customerDF GROUP BY customer_id) c ON c.customer_id = t.customer_id"
    )
