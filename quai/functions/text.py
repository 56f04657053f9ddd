"""String helpers: naive field splitting and text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Separator of the station export files.
STATION_SEPARATOR = ";"


def split_fields(line: Column | str, sep: str = STATION_SEPARATOR) -> Column:
    """Split a line at every ``sep``, keeping empty and trailing fields.

    No quote handling or trimming: a quoted separator splits the field,
    exactly as a plain ``str.split`` would.
    """
    pattern = "\\" + sep if sep in ".[]{}()\\*+?^$|" else sep
    return F.split(F.col(line) if isinstance(line, str) else line, pattern, -1)


def field(fields: Column | str, index: int) -> Column:
    """0-based field of a split line, NULL when the line is shorter."""
    return F.get(F.col(fields) if isinstance(fields, str) else fields, index)


def sha256_hex(c: Column) -> Column:
    """Lower-case hex SHA-256 of a string (UTF-8) or binary column."""
    return F.sha2(c, 256)


def strip_tags(c: Column) -> Column:
    """Remove every ``<...>`` markup tag."""
    return F.regexp_replace(c, "<[^>]*>", "")
