"""Values that change over time: periods of unchanged value, and the value valid on a day.

Deliveries repeat a customer's current score whether or not it changed. The
periods keep every change, which an insert-only dimension table can't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000


def value_periods(deliveries: DataFrame, key: str, value: str) -> DataFrame:
    """One row per key and period of unchanged value, with ``valid_from`` and ``valid_to``.

    ``deliveries`` holds ``key``, ``value``, ``path``, ``line_no`` and
    ``_modified_at`` of each delivered row. In a file the row with the lowest
    ``line_no`` counts, and among files of one time the one whose path sorts
    last. NULL is a value like any other; rows with a NULL key are left out.
    The latest period has a NULL ``valid_to``.
    """
    order = F.struct(F.col("path"), -F.col("line_no"))
    by_time = (
        deliveries.filter(F.col(key).isNotNull())
        .groupBy(key, F.col("_modified_at").alias("valid_from"))
        .agg(F.max_by(F.struct(value), order).alias("_value"))
    )
    in_time = Window.partitionBy(key).orderBy("valid_from")
    changes = by_time.withColumn("_before", F.lag("_value").over(in_time)).filter(~F.col("_value").eqNullSafe(F.col("_before")))
    return changes.select(key, F.col(f"_value.{value}").alias(value), "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))


def _utc_day(time: Column) -> Column:
    """Days since 1970 of a timestamp in UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(time) / _DAY_MICROS).cast("int")


def with_value_on_day(rows: DataFrame, periods: DataFrame, key: str, day: str, value: str, name: str) -> DataFrame:
    """``rows`` with the ``value`` that was valid for their ``key`` at the end of ``day`` (UTC), as column ``name``.

    Each pair of key and day is looked up once: the pairs and the starts of
    the periods are sorted together, and a pair takes the last start before
    it. A key with very many rows has no more pairs than days, so it makes no
    large group. Rows without key, day or period keep NULL.
    """
    asked = rows.select(F.col(key), F.unix_date(day).alias("_day")).filter(F.col(key).isNotNull() & F.col("_day").isNotNull()).distinct()
    starts = periods.select(key, _utc_day(F.col("valid_from")).alias("_day"), "valid_from", F.struct(value).alias("_value"))
    together = starts.unionByName(asked, allowMissingColumns=True)
    # A day's own periods come first, as they are valid by its end.
    in_time = Window.partitionBy(key).orderBy("_day", F.col("valid_from").asc_nulls_last())
    latest = together.withColumn("_latest", F.last("_value", ignorenulls=True).over(in_time)).filter(F.col("valid_from").isNull())
    found = latest.select(F.col(key).alias("_key"), F.date_from_unix_date("_day").alias("_on"), F.col(f"_latest.{value}").alias(name))
    return rows.join(found, (rows[key] == found["_key"]) & (rows[day] == found["_on"]), "left").select(*rows.columns, name)
