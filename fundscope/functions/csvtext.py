"""CSV records and fields from decoded file text, as Spark expressions.

A landed export is one row holding a whole file.  These expressions split
its text into records and a record into fields following RFC 4180 quoting:
a quoted field may hold commas, line breaks and doubled quotes (``""`` is one
quote).  Values are not trimmed.  Blank lines are skipped, as CSV readers do.

The patterns use possessive quantifiers only, so matching is linear in the
text and needs no backtracking stack, even for fields thousands of
characters long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted section.  Only a quote that begins a field opens one; others are plain characters.
QUOTED = r'"(?:[^"]++|"")*+(?:"|\z)'
# One record that is not blank: fields and commas up to a line break.
RECORD_PATTERN = rf'(?=[^\r\n])(?:{QUOTED})?+[^,\r\n]*+(?:,(?:{QUOTED})?+[^,\r\n]*+)*+'
# One field, right after a comma or the start.
FIELD_PATTERN = rf'(?<=^|,)((?:{QUOTED})?+[^,]*+)'


def records(text: Column) -> Column:
    """All records of a file's text, header first, as an array of strings."""
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)


def first_record(text: Column) -> Column:
    """The first record (the header line) of a file's text, after any blank lines."""
    return F.regexp_extract(text, RECORD_PATTERN, 0)


def unquote(field: Column) -> Column:
    """A field's value: a quoted section loses its outer quotes and has doubled quotes made single."""
    inner = F.regexp_extract(field, r'^"((?:[^"]++|"")*+)', 1)
    after = F.regexp_replace(field, f"^{QUOTED}", "")
    return F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after)).otherwise(field)


def fields(record: Column) -> Column:
    """The values of one record, in order."""
    return F.transform(F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 1), unquote)


def strip_bom(text: Column) -> Column:
    """The text without a leading byte-order mark."""
    return F.regexp_replace(text, "^\\x{FEFF}", "")
