"""Column expressions for extracting labels from URLs, and other string helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, substring_index


def last_segment(url: Column | str) -> Column:
    """Return the substring after the last ``/``, or the whole string if there is none."""
    return substring_index(url, "/", -1)


def opening_family(eco: Column | str = "eco") -> Column:
    """Extract the opening name without its numbered moves.

    ``.../Sicilian-Defense-2.Nf3`` becomes ``Sicilian-Defense-``. The trailing hyphen distinguishes
    a continuation from the base opening.
    """
    return regexp_extract(last_segment(eco), "^[^0-9]*", 0)


def opening_root(eco: Column | str = "eco") -> Column:
    """Extract the first word of the opening name, such as ``Sicilian``."""
    return regexp_extract(last_segment(eco), "^[^0-9-]*", 0)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or contains only spaces, tabs and line breaks."""
    return text.isNull() | ~text.rlike(r"[^ \t\r\n]")
