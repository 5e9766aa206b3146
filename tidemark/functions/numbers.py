"""Parsing numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# A whole number written with digits only (optionally signed).
INTEGER_TEXT = r"^[+-]?\d+$"


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def parse_double(text: Column | str) -> Column:
    """A decimal number text as a double; NULL for NULL, empty or non-numeric text ("None", "NaN")."""
    c = _trimmed(F.col(text) if isinstance(text, str) else text)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def parse_whole(text: Column | str, precision: int = 38) -> Column:
    """A whole-number text as ``decimal(precision, 0)``; NULL when it is not one."""
    c = _trimmed(F.col(text) if isinstance(text, str) else text)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(f"decimal({precision},0)"))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass through.  Spark orders NaN above every
    number, so a comparison such as ``volume >= 0`` would otherwise accept it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)
