"""Text rules shared by all readers and jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed(text: Column | str) -> Column:
    """`text` without white space at its ends; tabs, line ends and no-break spaces count."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def trimmed_or_null(text: Column | str) -> Column:
    """The same, null if nothing is left."""
    return F.nullif(trimmed(text), F.lit(""))


def year_number(text: Column | str) -> Column:
    """Integer part of a year written as '1974', '1974.0' or ' 1974 '; null otherwise."""
    return F.nullif(F.regexp_extract(trimmed(text), r"^(\d+)(\.\d*)?$", 1), F.lit("")).try_cast("int")


def decade_years(text: Column | str) -> tuple[Column, Column]:
    """First and last year of a decade written as '1961-1971'; null otherwise."""
    pattern = r"^(\d{4})\s*-\s*(\d{4})$"
    years = [F.nullif(F.regexp_extract(trimmed(text), pattern, i), F.lit("")).try_cast("int") for i in (1, 2)]
    return years[0], years[1]
