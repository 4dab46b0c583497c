"""Column expressions that turn export text into typed values.

All of them stay inside Spark's expression engine (no Python UDFs) and never
raise on bad input: text that does not have the expected shape becomes NULL.
ANSI casts raise on bad text, so each cast is guarded by a shape check and
done with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundscope.schema import NULL_TOKENS

# Optionally signed decimal, with an optional exponent: 12, -3.5, .5, 1e3, 2.E-4.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Date, optionally followed by a time of day: 2015-10-09 or 2015-10-09 11:36:00.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
# Date and time only: a column parsed with this single format loses its date-only values.
DATETIME_ONLY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Integer key, optionally written with a trailing ".0" as float exports do.
ID_PATTERN = r"^-?[0-9]+(\.0)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


_TOKENS_SQL = ", ".join("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in NULL_TOKENS)


def null_tokens(c: str | Column) -> Column:
    """The text itself, or NULL when it is one of the missing-value tokens.

    The token set is written as one SQL expression, so building it costs one
    call into the JVM per column however many tokens there are.
    """
    if isinstance(c, str):
        name = "`" + c.replace("`", "``") + "`"
        return F.expr(f"CASE WHEN {name} IN ({_TOKENS_SQL}) THEN NULL ELSE {name} END")
    return F.when(~F.array_contains(F.expr(f"array({_TOKENS_SQL})"), c), c)


def to_double(c: str | Column) -> Column:
    """Decimal or exponent text as a double; NaN, infinities, '1,000' and the like are NULL."""
    c = _col(c)
    value = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def to_timestamp_ntz(c: str | Column, pattern: str = TIMESTAMP_PATTERN) -> Column:
    """``yyyy-MM-dd`` with an optional `` HH:mm:ss`` as a zone-less timestamp, else NULL.

    Each value is judged on its own; ``pattern`` can narrow the accepted shape
    (``DATETIME_ONLY_PATTERN`` reproduces a reader that fixes one format).
    """
    c = _col(c)
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def to_id(c: str | Column) -> Column:
    """Integer text (a trailing '.0' allowed) as a bigint, else NULL."""
    c = _col(c)
    digits = F.regexp_replace(c, r"\.0$", "")
    return F.when(c.rlike(ID_PATTERN), digits.try_cast("bigint"))


def normalize_header(c: str | Column) -> Column:
    """Trim, lower-case and replace each space by '_' (the cleaning's column names)."""
    c = _col(c)
    # All Unicode white space, as Python's strip() removes it.
    trimmed = F.regexp_replace(c, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z", "")
    return F.regexp_replace(F.lower(trimmed), " ", "_")


def normalize_name(name: str) -> str:
    """The same normalization for a column name known while building a plan."""
    return name.strip().lower().replace(" ", "_")


def is_dropped_name(name: str) -> bool:
    """Blank names and names starting with 'unnamed' are not data columns."""
    return name == "" or name.startswith("unnamed") or _is_blank_placeholder(name)


def _is_blank_placeholder(name: str) -> bool:
    # Spark names a blank CSV header `_c<n>`.
    return name.startswith("_c") and name[2:].isdigit()
