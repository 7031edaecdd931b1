"""Reports on the landing area: what arrived, when, how clean and how often.

These read the recorded landing tables (lines of the landed files and the
landing listing) and help operate the ingest: schema drift, late and
duplicated data, re-sent files, daily delivery volumes and dimension
re-deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions import json as J
from tillroll.functions.csv import is_blank
from tillroll.functions.text import date_from_text, dir_date, file_name
from tillroll.operators.cleaning import CUSTOMER_COLUMNS
from tillroll.operators.dimensions import with_file_order
from tillroll.plans import inputs
from tillroll.sources.csv_lines import parse_csv_lines
from tillroll.sources.json_lines import corrupt_lines, read_basket_json
from tillroll.sources.listing import select_files


def clean_basket_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed JSON basket lines as typed line items, one row per basket element."""
    return inputs.items(spark, source_dir)


def clean_customer_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer deliveries read by header, with the loyalty score as int."""
    return inputs.customer_rows(spark, source_dir)


def clean_product_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product catalog deliveries read by header, values unchanged."""
    return inputs.product_rows(spark, source_dir)


def read_basket_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed basket lines in the declared nested schema, corrupt lines kept as records."""
    return read_basket_json(inputs.json_lines(spark, source_dir))


def read_customer_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer deliveries as text columns named by header, malformed rows dropped."""
    return parse_csv_lines(inputs.table(spark, source_dir, "customer_lines"), CUSTOMER_COLUMNS)


def find_landed_files(
    spark: SparkSession, source_dir: str, root: str = inputs.BASKET_ROOT, pattern: str = ".json"
) -> DataFrame:
    """Recorded landed files below ``root`` whose relative path matches ``pattern``."""
    return select_files(inputs.landed_files(spark, source_dir), root, pattern)


def _parsed_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basket lines that are one JSON object, with their directory date and parsed object."""
    lines = inputs.json_lines(spark, source_dir).filter(~is_blank(F.col("line")))
    parsed = lines.select("path", "line_no", "line", "landed_at", J.parse_line(F.col("line")).alias("_parsed"))
    return parsed.filter(J.is_json_object(F.col("line"), F.col("_parsed"))).select(
        "path",
        "line_no",
        "landed_at",
        dir_date(F.col("path")).alias("dir_date"),
        J.object_of(F.col("_parsed")).alias("obj"),
    )


def json_field_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing date and top-level field: lines holding the field and their share."""
    objects = _parsed_objects(spark, source_dir)
    per_date = objects.groupBy("dir_date").agg(F.count(F.lit(1)).alias("_lines"))
    fields = objects.select("dir_date", F.explode(J.field_names(F.col("obj"))).alias("field"))
    counts = fields.groupBy("dir_date", "field").agg(F.count(F.lit(1)).alias("lines"))
    return counts.join(per_date, "dir_date").select(
        "dir_date", "field", "lines", (F.col("lines") / F.col("_lines")).alias("share")
    )


def _dated_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    objects = _parsed_objects(spark, source_dir)
    return objects.select(
        "path",
        "line_no",
        "landed_at",
        "dir_date",
        J.text_field(F.col("obj"), "customer_id").alias("customer_id"),
        J.text_field(F.col("obj"), "date_of_purchase").alias("date_of_purchase"),
    ).withColumn("pdate", date_from_text(F.col("date_of_purchase")))


def landing_lag_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of days between purchase date and landing directory date."""
    dated = _dated_objects(spark, source_dir).filter(F.col("pdate").isNotNull() & F.col("dir_date").isNotNull())
    lagged = dated.select(F.datediff("dir_date", "pdate").alias("lag_days"))
    # One row per number of days is left when the total is taken.
    total = F.sum("lines").over(Window.partitionBy())
    return lagged.groupBy("lag_days").agg(F.count(F.lit(1)).alias("lines")).select(
        "lag_days", "lines", (F.col("lines") / total).alias("share")
    )


def late_basket_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basket lines landed in a directory dated after their purchase date."""
    dated = _dated_objects(spark, source_dir).filter(F.col("pdate").isNotNull() & (F.col("dir_date") > F.col("pdate")))
    return dated.select(
        "path",
        "line_no",
        "customer_id",
        "date_of_purchase",
        "dir_date",
        "pdate",
        F.datediff("dir_date", "pdate").alias("lag_days"),
        "landed_at",
    )


def duplicate_basket_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line texts delivered more than once: occurrences, files and first landing."""
    lines = inputs.json_lines(spark, source_dir).filter(~is_blank(F.col("line")))
    return (
        lines.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("path").alias("files"),
            F.min("landed_at").alias("first_landed"),
        )
        .filter(F.col("occurrences") > 1)
    )


def redelivered_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basket files whose whole content repeats an earlier landed file.

    Each file gets a content fingerprint (line count and two sums of
    position-and-text hashes), an aggregation that never gathers a file's
    lines in one place. Files sharing a fingerprint are grouped; the
    earliest landed (then lowest path) is the original, and every other
    member is confirmed line by line against it before it is reported.
    """
    lines = inputs.json_lines(spark, source_dir)
    prints = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("landed_at").alias("landed_at"),
        F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.hash("line", "line_no").cast("decimal(38,0)")).alias("_h2"),
    )
    originals = prints.groupBy("lines", "_h1", "_h2").agg(
        F.min_by("path", F.struct("landed_at", "path")).alias("original_path"),
        F.count(F.lit(1)).alias("_members"),
    )
    candidates = prints.join(originals.filter(F.col("_members") > 1), ["lines", "_h1", "_h2"]).filter(
        F.col("path") != F.col("original_path")
    )
    copy_lines = lines.select("path", "line_no", "line").join(candidates.select("path", "original_path"), "path")
    original_lines = lines.select(
        F.col("path").alias("original_path"), "line_no", F.col("line").alias("_original_line")
    ).join(candidates.select("original_path"), "original_path", "left_semi")
    matching = (
        copy_lines.join(original_lines, ["original_path", "line_no"])
        .filter(F.col("line") == F.col("_original_line"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("_matching"))
    )
    return (
        candidates.join(matching, "path")
        .filter(F.col("_matching") == F.col("lines"))
        .select("path", "original_path", "landed_at", "lines")
    )


def landing_daily_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing directory date: basket files, bytes, lines and arrival window."""
    listing = inputs.landed_files(spark, source_dir)
    prefix = inputs.BASKET_ROOT + "/"
    name = file_name(F.col("path"))
    files = listing.filter(
        F.col("path").startswith(prefix)
        & F.col("path").rlike("^" + prefix.replace(".", r"\.") + r"d=[0-9]{4}-[0-9]{2}-[0-9]{2}/")
        & name.endswith(".json")
        & ~name.startswith(".")
        & ~name.startswith("_")
    ).withColumn("dir_date", dir_date(F.col("path")))
    line_counts = inputs.table(spark, source_dir, "basket_lines").groupBy("path").agg(F.count(F.lit(1)).alias("_lines"))
    return (
        files.join(line_counts, "path", "left")
        .groupBy("dir_date")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("length").cast("bigint").alias("bytes"),
            F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
            F.min("modified_at").alias("first_landed"),
            F.max("modified_at").alias("last_landed"),
        )
    )


def customer_redeliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers delivered in several files, with first and last delivered scores."""
    rows = inputs.customer_rows(spark, source_dir, keep=["path", "line_no"]).filter(F.col("customer_id").isNotNull())
    per_file = rows.groupBy("customer_id", "path").agg(
        F.min_by("loyalty_score", "line_no").alias("score")
    )
    ordered = with_file_order(per_file, inputs.landed_files(spark, source_dir))
    file_rank = F.struct("_modified_at", "path")
    return (
        ordered.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.min_by("score", file_rank).alias("first_score"),
            F.max_by("score", file_rank).alias("last_score"),
        )
        .filter(F.col("files") >= 2)
        .withColumn("changed", ~F.col("first_score").eqNullSafe(F.col("last_score")))
    )


def product_changes(spark: SparkSession, source_dir: str, old_file: str = "products.csv", new_file: str = "products-2.csv") -> DataFrame:
    """Products re-sent in a later catalog file with another description or category."""
    rows = inputs.product_rows(spark, source_dir, keep=["path", "line_no"]).filter(F.col("product_id").isNotNull())

    def first_rows(name: str, prefix: str) -> DataFrame:
        picked = rows.filter(file_name(F.col("path")) == name).groupBy("product_id").agg(
            F.min_by(F.struct("product_description", "product_category"), "line_no").alias("_row")
        )
        return picked.select(
            "product_id",
            F.col("_row.product_description").alias(f"{prefix}_description"),
            F.col("_row.product_category").alias(f"{prefix}_category"),
        )

    both = first_rows(old_file, "old").join(first_rows(new_file, "new"), "product_id")
    changed = ~F.col("old_description").eqNullSafe(F.col("new_description")) | ~F.col("old_category").eqNullSafe(
        F.col("new_category")
    )
    return both.filter(changed).select(
        "product_id", "old_description", "new_description", "old_category", "new_category"
    )


def landing_file_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed basket file: its landing day and time, lines, blank and corrupt lines, item rows.

    One row per ``.json`` file with recorded lines, for operating the feed:
    a file with many corrupt lines or no items stands out, and the counts
    reconcile with what a load of the file reads.
    """
    lines = inputs.json_lines(spark, source_dir)
    parsed = lines.select(
        "path",
        "landed_at",
        is_blank(F.col("line")).alias("_blank"),
        J.parse_line(F.col("line")).alias("_parsed"),
        "line",
    ).withColumn("_object", J.is_json_object(F.col("line"), F.col("_parsed")))
    basket = J.array_field(J.object_of(F.col("_parsed")), "basket")
    per_file = parsed.groupBy("path").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_blank"), True)).alias("blank_lines"),
        F.count(F.when(~F.col("_blank") & ~F.col("_object"), True)).alias("corrupt_lines"),
        F.coalesce(F.sum(F.when(F.col("_object") & basket.isNotNull(), F.size(basket))), F.lit(0))
        .cast("bigint")
        .alias("item_rows"),
    )
    return per_file.select(
        "path",
        dir_date(F.col("path")).alias("dir_date"),
        "landed_at",
        "lines",
        "blank_lines",
        "corrupt_lines",
        "item_rows",
    )


def quarantine_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed basket file: its lines, corrupt lines, and these as a share of its landing day's lines."""
    files = landing_file_status(spark, source_dir).withColumn("lines", F.col("lines") - F.col("blank_lines"))
    of_day = F.sum("lines").over(Window.partitionBy("dir_date"))
    return files.select("dir_date", "path", "lines", "corrupt_lines", F.try_divide("corrupt_lines", of_day).alias("day_share"))


_DELIVERY = r"^landing/sales/transactions/d=([0-9]{4}-[0-9]{2}-[0-9]{2})/transactions-([0-9]+)(-resent)?\.json$"


def delivery_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of days on which a site delivered no basket file, between its first and last delivery."""
    day = F.try_to_date(F.regexp_extract("path", _DELIVERY, 1), "yyyy-MM-dd")
    files = inputs.landed_files(spark, source_dir).filter(F.col("path").rlike(_DELIVERY))
    delivered = files.select(F.regexp_extract("path", _DELIVERY, 2).alias("site"), day.alias("day")).filter("day IS NOT NULL").distinct()
    pairs = delivered.withColumn("_before", F.lag("day").over(Window.partitionBy("site").orderBy("day")))
    missing = F.date_diff("day", "_before") - 1
    return pairs.filter(missing > 0).select(
        "site", F.date_add("_before", 1).alias("first_missing"), F.date_sub("day", 1).alias("last_missing"), missing.alias("days")
    )
