"""CSV sources: delivered files, or a table of their recorded lines.

Each file's first line is its header, and columns are matched across files
by header name: a file that lacks a column gives NULL there, and a file
with a reordered header still maps by name. A line whose field count
differs from its own file's header is malformed and dropped, whatever
columns a later step selects. Blank lines are skipped; values are text,
kept as written except that an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import csv as C
from tillroll.sources.json_lines import numbered_lines, ordered_lines


def _header_lines(lines: DataFrame) -> DataFrame:
    """``(path, header line, its order)`` of each file: its line 1, else its first line in order."""
    if "line_no" in lines.columns:
        return lines.filter(F.col("line_no") == 1).select(
            "path", F.col("line").alias("_header_line"), F.col("line_no").alias("_header_order")
        )
    return lines.groupBy("path").agg(
        F.min_by("line", "line_order").alias("_header_line"), F.min("line_order").alias("_header_order")
    )


def _order_column(lines: DataFrame) -> str:
    return "line_no" if "line_no" in lines.columns else "line_order"


def header_columns(lines: DataFrame) -> list[str]:
    """Union of the header names of all files, in order of first position.

    Only header lines (one per file) are read, and only the distinct names
    reach the driver.
    """
    names = (
        _header_lines(lines)
        .select(F.posexplode(C.fields(F.col("_header_line"))).alias("pos", "name"))
        .filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("pos").alias("pos"))
        .orderBy("pos", "name")
        .collect()
    )
    return [r.name for r in names]


def parse_csv_lines(lines: DataFrame, columns: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Well-formed data lines of a CSV line frame, as text columns named by header.

    ``lines`` has ``path`` and ``line``, and either ``line_no`` (line 1 is
    the header) or ``line_order`` (the first line in that order is the
    header). ``columns`` fixes the output columns (default: the union of
    all header names). ``keep`` names line-frame columns to carry along,
    such as ``path`` or ``line_no``. Files are matched to their header by
    a join on the path; the header side has one row per file.
    """
    if columns is None:
        columns = header_columns(lines)
    keep = list(keep or [])
    order = _order_column(lines)
    headers = _header_lines(lines).select(
        F.col("path").alias("_header_path"), C.fields(F.col("_header_line")).alias("_header"), "_header_order"
    )
    data = lines.filter(~C.is_blank(F.col("line"))).select(
        *{c: F.col(c) for c in ["path", order, *keep]}.values(), C.fields(F.col("line")).alias("_values")
    )
    joined = data.join(headers, data["path"] == headers["_header_path"], "inner").filter(
        (F.col(order) != F.col("_header_order")) & (F.size("_values") == F.size("_header"))
    )
    out = []
    for name in columns:
        position = F.array_position(F.col("_header"), F.lit(name))
        out.append(F.when(position > 0, F.element_at(F.col("_values"), position.cast("int"))).alias(name))
    return joined.select(*keep, *out)


def read_csv(spark: SparkSession, paths: list[str] | str, columns: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Read CSV files by header as text columns, dropping malformed lines.

    Files are read with the splittable text source, so a large delivery is
    spread over many tasks. Asking to keep ``line_no`` reads each file
    whole instead, since line numbers need the whole file in order.
    """
    if keep and "line_no" in keep:
        return parse_csv_lines(numbered_lines(spark, paths), columns, keep)
    return parse_csv_lines(ordered_lines(spark, paths), columns, keep)
