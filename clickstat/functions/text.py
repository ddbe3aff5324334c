"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end, Unicode separators and the C0/C1 spacing controls included.
_EDGE_SPACE = r"^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$"


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing white space, including non-ASCII spaces."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_SPACE, "")
