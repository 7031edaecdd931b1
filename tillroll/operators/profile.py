"""Views, previews and profiles of tables in the session."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE_SCHEMA = "table_name string, row_count bigint, position int, column_name string, data_type string, nullable boolean"
CATALOG_SCHEMA = "table_name string, table_type string, is_temporary boolean, row_count bigint"


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register (or replace) a temporary view for each ``name -> DataFrame``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def preview(df: DataFrame, order: list[str], rows: int = 20) -> DataFrame:
    """The first rows under a total order (NULLs first), planned as a distributed top-k."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(rows)


def profile_table(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Row count and, per column, position, name, simple type name and nullability.

    The count is one aggregation, used as a scalar subquery beside the
    column description taken from the schema.
    """
    columns = [
        (i + 1, f.name, f.dataType.simpleString(), bool(f.nullable)) for i, f in enumerate(df.schema.fields)
    ]
    described = spark.createDataFrame(columns, "position int, column_name string, data_type string, nullable boolean")
    count = df.select(F.count(F.lit(1))).scalar()
    return described.select(
        F.lit(name).alias("table_name"),
        count.cast("bigint").alias("row_count"),
        "position",
        "column_name",
        "data_type",
        "nullable",
    )


def profile_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`profile_table` of several tables, as one DataFrame."""
    profiles = [profile_table(spark, name, df) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, profiles)


def profile_catalog(spark: SparkSession, names: list[str] | None = None) -> DataFrame:
    """One row per table or view the session lists: its kind, whether temporary, row count.

    ``names`` restricts the report to the given names (case-insensitive).
    """
    wanted = {n.lower() for n in names} if names is not None else None
    rows = []
    for table in spark.catalog.listTables():
        if wanted is not None and table.name.lower() not in wanted:
            continue
        qualified = table.name if table.isTemporary else f"{table.database}.{table.name}" if table.database else table.name
        count = spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count"))
        rows.append(
            count.select(
                F.lit(table.name).alias("table_name"),
                F.lit(table.tableType).alias("table_type"),
                F.lit(bool(table.isTemporary)).alias("is_temporary"),
                F.col("row_count"),
            )
        )
    if not rows:
        return spark.createDataFrame([], CATALOG_SCHEMA)
    return reduce(DataFrame.unionByName, rows)
