"""JSON-lines sources: landed basket files and any line table holding them.

Lines are first brought into a *line frame*: a DataFrame with a ``line``
column and, where known, ``path``, ``line_no`` and ``landed_at``. Landed
files become a line frame through Spark's splittable text source; a table
of recorded lines already is one. :func:`parse_records` then parses every
line once (as a VARIANT) into a declared schema, keeping each line that is
not exactly one JSON object as a corrupt record instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import json as J
from tillroll.functions.csv import is_blank

CORRUPT = "_corrupt_record"

# Declared schema of a landed basket line. ``price`` stays a VARIANT so the
# cleaning step can tell integers, decimals, exponents and strings apart.
BASKET_FIELDS: list[tuple[str, str]] = [
    ("basket", "array<struct<price:variant,product_id:string>>"),
    ("customer_id", "string"),
    ("date_of_purchase", "string"),
    ("note", "string"),
    ("store_id", "string"),
]


def text_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Lines of text files with their file path and modification time.

    Spark's text source splits large files across tasks, so no file has to
    fit in memory; line numbers are not known on this path.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def ordered_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Lines of text files with ``line_order``, a key that sorts a file's lines in file order.

    Spark's text source reads each split of a file in order, so the split's
    start offset and a row id taken straight off the scan order the lines
    without gathering a file in one task. (The row id is only an order: it
    is not a line number.)
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.struct(
            F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("row")
        ).alias("line_order"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def numbered_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Lines of text files with 1-based line numbers.

    Each file is read whole by one task (the ``wholetext`` text source), so
    this suits delivery files of dimensions, not the bulk fact files. A
    final newline does not start an extra line, and a carriage return
    before a newline is dropped.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    whole = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
    body = F.regexp_replace(F.col("content"), r"\r?\n$", "")
    return whole.select(
        "path",
        "landed_at",
        F.posexplode(F.split(body, r"\r?\n", -1)).alias("pos", "line"),
    ).select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "landed_at")


def _field_path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def parse_records(lines: DataFrame, fields: list[tuple[str, str]], keep: list[str] | None = None) -> DataFrame:
    """Parse the ``line`` column of a line frame into declared fields.

    One row per non-blank line. A line that is exactly one JSON object
    fills each declared field (NULL where absent, NULL or of another
    shape); any other line leaves every field NULL and keeps its text in
    ``_corrupt_record``. ``keep`` names line-frame columns to carry along.
    """
    keep = list(keep or [])
    parsed = lines.filter(~is_blank(F.col("line"))).select(
        *keep, F.col("line"), J.parse_line(F.col("line")).alias("_parsed")
    )
    ok = J.is_json_object(F.col("line"), F.col("_parsed"))
    obj = J.object_of(F.col("_parsed"))
    columns: list[Column] = [F.when(~ok, F.col("line")).alias(CORRUPT)]
    for name, dtype in fields:
        columns.append(F.when(ok, F.try_variant_get(obj, _field_path(name), dtype)).alias(name))
    return parsed.select(*keep, *columns)


def basket_records(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Basket lines parsed into the declared basket schema (price as VARIANT)."""
    return parse_records(lines, BASKET_FIELDS, keep)


def with_text_prices(records: DataFrame) -> DataFrame:
    """Basket records with each price shown as its JSON text (strings unquoted)."""
    priced = F.transform(
        F.col("basket"),
        lambda e: F.when(
            e.isNotNull(),
            F.struct(
                F.try_variant_get(e["price"], "$", "string").alias("price"),
                e["product_id"].alias("product_id"),
            ),
        ),
    )
    return records.withColumn("basket", priced)


def read_basket_json(lines: DataFrame) -> DataFrame:
    """Basket lines as the declared nested schema, corrupt lines kept as records.

    Columns: ``_corrupt_record, basket array<struct<price,product_id>>,
    customer_id, date_of_purchase, note, store_id``, all text.
    """
    return with_text_prices(basket_records(lines)).select(
        CORRUPT, "basket", "customer_id", "date_of_purchase", "note", "store_id"
    )


def corrupt_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Non-blank lines that are not exactly one JSON object."""
    keep = list(keep or [])
    parsed = lines.filter(~is_blank(F.col("line"))).select(
        *keep, F.col("line"), J.parse_line(F.col("line")).alias("_parsed")
    )
    return parsed.filter(~J.is_json_object(F.col("line"), F.col("_parsed"))).select(*keep, "line")


def read_json(
    spark: SparkSession,
    paths: list[str] | str,
    schema: T.StructType | str | None = None,
    primitives_as_string: bool = False,
) -> DataFrame:
    """Read JSON-lines files with Spark's JSON source.

    Without a schema the schema is inferred from the whole input (not a
    sample); numbers infer as ``bigint``/``double`` unless
    ``primitives_as_string``. A malformed line becomes a row of NULLs with
    its text in ``_corrupt_record`` (Spark would keep the fields it parsed
    before the error; they are cleared here).
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = (
        spark.read.option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("samplingRatio", "1.0")
        .option("primitivesAsString", str(primitives_as_string).lower())
    )
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(paths)
    if CORRUPT not in df.columns:
        # No malformed line: keep the column anyway so the schema is stable.
        return df.withColumn(CORRUPT, F.lit(None).cast("string"))
    corrupt = F.col(CORRUPT).isNotNull()
    return df.select(
        *[
            F.col(c) if c == CORRUPT else F.when(~corrupt, F.col(c)).alias(c)
            for c in df.columns
        ]
    )
