"""Symbol list parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, Unicode included (tabs, no-break spaces).
EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_text(c: Column) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner spacing."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def symbol_list(csv_text: Column | str) -> Column:
    """Split comma-separated symbol text into its non-empty, stripped pieces.

    Case is kept and pieces are not checked against any table; repeated pieces
    stay (use ``array_distinct`` for a set that keeps first-occurrence order).
    """
    c = F.col(csv_text) if isinstance(csv_text, str) else csv_text
    pieces = F.transform(F.split(c, ","), strip_text)
    return F.filter(pieces, lambda s: s != "")
