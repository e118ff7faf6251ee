"""Column functions for quoted-CSV text lines.

Station exports arrive one text line per row.  These helpers strip the byte
order mark and carriage return an export may carry, split a line into its
double-quoted CSV fields and remove the quoting - all as JVM-side
expressions, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after its separating comma (the line is prefixed with one):
# either a double-quoted field (doubled quotes escape a quote; a field left
# open at the end of a truncated line runs to the end) or unquoted text up to
# the next comma.  Possessive repeats keep the match iterative, however long the field.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"?|[^,]*)'


def strip_line(line: Column) -> Column:
    """Drop one leading UTF-8 byte order mark and one trailing CR."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def csv_fields(line: Column) -> Column:
    """Split a stripped CSV line into its raw (still quoted) fields.

    An empty line has no fields.
    """
    return F.when(line == "", F.array().cast("array<string>")).otherwise(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1))


def unquote(field: Column) -> Column:
    """Field text without its surrounding quotes; doubled quotes become one."""
    quoted = field.startswith('"')
    inner = F.regexp_replace(F.regexp_replace(field, '^"', ""), '"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def empty_to_null(text: Column) -> Column:
    return F.when(text == "", F.lit(None).cast("string")).otherwise(text)


def field_values(line: Column) -> Column:
    """``array<string>`` of unquoted field values of a stripped CSV line."""
    return F.transform(csv_fields(line), unquote)


def nth(values: Column, position: int) -> Column:
    """1-based field value, NULL when the line is shorter."""
    return F.try_element_at(values, F.lit(position))


def parse_double(text: Column) -> Column:
    """A decimal number, NULL when empty or unparsable."""
    return text.try_cast("double")


def parse_int(text: Column) -> Column:
    return text.try_cast("int")
