"""Small column functions for texts that Spark has no single function for."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def count_characters(text: Column, kept: str) -> Column:
    """Number of characters of ``text`` in the regular-expression class body ``kept``."""
    return F.length(F.regexp_replace(text, f"[^{kept}]+", "")).cast("long")
