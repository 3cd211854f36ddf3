"""Strict parsing of 64-bit account and post ids from text.

Id lists and edge files are plain text landed by other tools, so every line is
validated: after trimming spaces, tabs, carriage returns and line feeds at both
ends, a field must be one or more ASCII digits whose value lies in
1 .. 9223372036854775807. Leading zeros are allowed. Anything else (signs,
decimals, hex, full-width digits, inner blanks, values beyond 64 bits) is invalid
and parses to null, so callers can route it to a quarantine output.

Ids are kept as longs end to end; most ids exceed 2**53 and would be corrupted by
a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One id per line, optionally padded with spaces, tabs, CR or LF.
ID_LINE_PATTERN = r"^[ \t\r\n]*([0-9]+)[ \t\r\n]*\z"

# "AUTHOR, REPOSTER": exactly two comma-separated id fields, each optionally padded.
EDGE_LINE_PATTERN = r"^[ \t\r\n]*([0-9]+)[ \t\r\n]*,[ \t\r\n]*([0-9]+)[ \t\r\n]*\z"


def _positive_long(digits: Column) -> Column:
    """Digits to a long; null when empty, beyond 64 bits, or zero."""
    value = digits.try_cast("long")
    return F.when(value > 0, value)


def parse_id(line: Column | str) -> Column:
    """Parse one id line into a long, or null when the line is not a valid id."""
    return _positive_long(F.regexp_extract(line, ID_LINE_PATTERN, 1))


ID_TRIM = " \t\r\n"


def _trimmed_long(text: Column) -> Column:
    return F.trim(text, F.lit(ID_TRIM)).try_cast("long")


def id_line_value(line: Column | str) -> Column:
    """The id of a line already known to match ``ID_LINE_PATTERN`` (null if 0 or beyond 64 bits)."""
    value = _trimmed_long(F.col(line) if isinstance(line, str) else line)
    return F.when(value > 0, value)


def is_id_line(line: Column | str) -> Column:
    """Whether a line is a valid id line. The regex runs first; the cast only on matches."""
    line = F.col(line) if isinstance(line, str) else line
    return F.coalesce(line.rlike(ID_LINE_PATTERN) & (_trimmed_long(line) > 0), F.lit(False))


def edge_line_fields(line: Column | str) -> tuple[Column, Column]:
    """(src, dst) of a line already known to match ``EDGE_LINE_PATTERN``."""
    fields = F.split(F.col(line) if isinstance(line, str) else line, ",")
    return _trimmed_long(fields[1]), _trimmed_long(fields[0])


def is_edge_line(line: Column | str) -> Column:
    """Whether a line is a valid edge line. The regex runs first; splitting only on matches."""
    line = F.col(line) if isinstance(line, str) else line
    src, dst = edge_line_fields(line)
    return F.coalesce(line.rlike(EDGE_LINE_PATTERN) & (src > 0) & (dst > 0), F.lit(False))


def edge_fields(line: Column | str) -> tuple[Column, Column]:
    """Parse an edge line 'AUTHOR, REPOSTER' into (src, dst) = (reposter, author).

    Both are null unless the whole line is valid.
    """
    author = _positive_long(F.regexp_extract(line, EDGE_LINE_PATTERN, 1))
    reposter = _positive_long(F.regexp_extract(line, EDGE_LINE_PATTERN, 2))
    valid = author.isNotNull() & reposter.isNotNull()
    return F.when(valid, reposter), F.when(valid, author)
