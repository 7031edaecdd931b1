"""Row and column transforms used by the cleaning steps.

All are lazy DataFrame-to-DataFrame functions, composable with
``df.transform``; none starts a Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import date_from_text, int_from_text


def explode_array(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """One row per array element; a NULL or empty array gives no row, repeats are kept."""
    alias = alias or f"{column}_element"
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(F.col(column)).alias(alias))


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Promote a struct column's fields to top-level columns (one level, no prefix).

    A NULL struct gives NULL in every promoted field.
    """
    others = [c for c in df.columns if c != column]
    return df.select(*others, f"{column}.*")


def select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep and order the listed columns; every other column is dropped."""
    return df.select(*columns)


def cast_date(df: DataFrame, source: str, target: str = "date") -> DataFrame:
    """Append the calendar date of a timestamp text; NULL if it does not start with a valid date."""
    return df.withColumn(target, date_from_text(F.col(source)))


def cast_int(df: DataFrame, column: str) -> DataFrame:
    """Convert a numeric or text column to int in place.

    Text keeps the integer part of a plain decimal number (``"7.9"`` gives
    7); other text and values outside the int range give NULL.
    """
    return df.withColumn(column, int_from_text(F.col(column).cast("string")))
