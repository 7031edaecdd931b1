"""CSV field splitting for delivered text lines.

A delivered CSV line is a comma-separated list of fields. A field that
starts with a double quote runs to the matching closing quote (a doubled
quote inside stands for one quote) and may hold commas; elsewhere a quote
is an ordinary character. A quoted field loses its quotes, an empty field
is NULL, and every other value is kept exactly as written, spaces and case
included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after a comma: either a quoted field or a run of anything but
# commas. The scan never steps back into a quoted field, whatever its length.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def split_fields(line: Column) -> Column:
    """Raw fields of a CSV line, quotes still in place; empty fields are kept."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes of a quoted field and undouble inner quotes."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != "", value)


def fields(line: Column) -> Column:
    """Unquoted field values of a CSV line, empty fields as NULL."""
    return F.transform(split_fields(line), unquote)


def is_blank(line: Column) -> Column:
    """True for an empty or white-space-only line."""
    return F.btrim(line, F.lit(" \t\r")) == ""
