"""Deleting expired files, as the owner of a table would from the list that the library gives."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame


def remove_files(expired: DataFrame) -> int:
    """Delete the listed files, all made by the test itself, and folders left empty; returns their number."""
    paths = [urlparse(r.location).path for r in expired.select("location").collect()]
    for path in paths:
        folder, name = os.path.split(path)
        os.remove(path)
        if os.path.exists(f"{folder}/.{name}.crc"):
            os.remove(f"{folder}/.{name}.crc")
        if not os.listdir(folder):
            os.rmdir(folder)
    return len(paths)
