"""Column-level functions: text to typed values, JSON and CSV line parsing."""

from tillroll.functions.text import (
    date_from_text,
    dir_date,
    file_name,
    int_from_text,
    month_start,
    normalise_category,
    timestamp_from_text,
)

__all__ = [
    "date_from_text",
    "dir_date",
    "file_name",
    "int_from_text",
    "month_start",
    "normalise_category",
    "timestamp_from_text",
]
