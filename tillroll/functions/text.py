"""Column expressions for turning landed text into typed values.

Every function here returns a Spark ``Column`` built from built-in
expressions, so it runs inside whole-stage code generation on the
executors and never ships rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and digits, optionally with a fractional part, with
# optional surrounding white space. Group 1 is the signed integer part.
_INT_TEXT = r"^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*$"

# A calendar date at the start of a timestamp text, followed by the end,
# a space or a 'T'.
_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( |T|$)"

# A purchase time 'yyyy-MM-dd HH:mm:ss', optionally with a fraction, with a
# space or 'T' before the hour.
_TIMESTAMP_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,9})?$"

# The date of a landing directory segment such as 'd=2021-03-04'.
_DIR_DATE = r"(^|/)d=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)"


def int_from_text(text: Column) -> Column:
    """Integer part (toward zero) of a decimal number written as text.

    Accepts an optional sign and digits with an optional fraction and
    surrounding white space; anything else, or a value outside the int
    range, gives NULL. ``"7.9"`` gives 7 and ``"-7.9"`` gives -7, as a
    non-ANSI cast did, while overflow gives NULL instead of wrapping.
    """
    whole = F.regexp_extract(text, _INT_TEXT, 1)
    return F.when(text.rlike(_INT_TEXT), whole.try_cast("int"))


def date_from_text(text: Column) -> Column:
    """Calendar date of a timestamp text that starts with a valid yyyy-MM-dd.

    The date must be followed by the end of the text, a space or 'T';
    an impossible day such as 2021-02-30 gives NULL.
    """
    return F.when(
        text.rlike(_DATE_PREFIX),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def timestamp_from_text(text: Column) -> Column:
    """Wall-clock time of 'yyyy-MM-dd HH:mm:ss[.fraction]' (space or T), else NULL."""
    normalised = F.concat_ws(
        " ",
        F.regexp_extract(text, _TIMESTAMP_TEXT, 1),
        F.regexp_extract(text, _TIMESTAMP_TEXT, 2),
    )
    return F.when(
        text.rlike(_TIMESTAMP_TEXT),
        normalised.try_cast("timestamp_ntz"),
    )


def dir_date(path: Column) -> Column:
    """Date of the 'd=YYYY-MM-DD' directory segment of a landed file path."""
    text = F.regexp_extract(path, _DIR_DATE, 2)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def file_name(path: Column) -> Column:
    """Last segment of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def month_start(date: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(date, "month")


def normalise_category(category: Column) -> Column:
    """Category trimmed and lower-cased; an empty value becomes NULL."""
    cleaned = F.lower(F.trim(category))
    return F.when(cleaned != "", cleaned)
