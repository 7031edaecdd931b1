"""JSON-line parsing with Spark's VARIANT type.

A landed basket line is parsed once into a VARIANT. VARIANT keeps the JSON
type of every number (integer, decimal or floating point), which the
cleaning rules need: a price written with an exponent is rejected while
``70.5`` keeps its integer part. A line counts as one JSON object only if
nothing but white space follows the object, so each line is parsed inside
a two-element array whose second element is a fixed marker; trailing text,
a second object or a stray bracket breaks that array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import int_from_text

# Marker placed after each line; a line cannot reach it unless it is
# exactly one JSON value.
_END_MARKER = "\u0001end-of-line"
_END_MARKER_JSON = '"\\u0001end-of-line"'


def parse_line(line: Column) -> Column:
    """VARIANT holding ``[parsed line, marker]``, or NULL if the line is not JSON.

    The parse is guarded by an always-true test on the task number. That makes the
    projection holding it non-deterministic, and the optimizer never
    pushes a filter through such a projection: filters on parsed fields
    (``customer_id IS NOT NULL`` and the like) then run on the one parse
    result instead of being pushed below it, which would parse every line
    a second time (and, for a small input, inside the single scan task).
    """
    wrapped = F.concat(F.lit("["), line, F.lit("\n," + _END_MARKER_JSON + "]"))
    return F.when(F.spark_partition_id() >= 0, F.try_parse_json(wrapped))


def is_json_object(line: Column, parsed: Column) -> Column:
    """True when ``line`` is exactly one JSON object.

    ``parsed`` is :func:`parse_line` of ``line``. Reaching the marker proves
    the line is one complete JSON value; a value starting with ``{`` is an
    object. Both tests are cheap next to the parse itself.
    """
    marker = F.try_variant_get(parsed, "$[1]", "string")
    return F.coalesce(
        parsed.isNotNull() & marker.eqNullSafe(F.lit(_END_MARKER)) & line.rlike(r"^[ \t\r\n]*\{"),
        F.lit(False),
    )


def object_of(parsed: Column) -> Column:
    """The parsed JSON object of a :func:`parse_line` result."""
    return F.variant_get(parsed, "$[0]", "variant")


def text_field(obj: Column, name: str) -> Column:
    """A top-level field as text: strings unquoted, other values as JSON."""
    return F.try_variant_get(obj, f"$.{name}", "string")


def field_names(obj: Column) -> Column:
    """Top-level field names of a JSON object, in written order."""
    return F.map_keys(F.try_variant_get(obj, "$", "map<string,variant>"))


def array_field(obj: Column, name: str) -> Column:
    """A top-level JSON array as ``array<variant>``; NULL unless it is an array."""
    return F.try_variant_get(obj, f"$.{name}", "array<variant>")


def json_int(value: Column) -> Column:
    """Integer part of a JSON number or numeric string held in a VARIANT.

    Integers and plain decimals keep their integer part toward zero; a
    string counts if it holds a plain decimal number, optionally padded
    with white space. Exponent notation, other text, booleans, NULL and
    values outside the int range give NULL.
    """
    kind = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    return F.when(~kind.isin("DOUBLE", "FLOAT"), int_from_text(text))
